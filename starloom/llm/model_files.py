"""Save and load trained models, so that later batches are scored with the same model.

A model is stored as a small Parquet table with one row per array, on any storage Spark can write to.
Nothing is pickled, so loading a model never executes code from its files.
"""

import io
from collections.abc import Iterator, Mapping
from dataclasses import is_dataclass
from typing import Any, TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from starloom.errors import SchemaMismatch

Model = TypeVar("Model")

_SCHEMA = "part string, array binary"


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a ``QualityModel``, ``LanguageModel`` or ``SecretModel`` to a new directory."""
    parts = list(_serialize_parts(model, type(model).__name__))
    spark.createDataFrame(parts, _SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a ``model_class`` instance, raising ``SchemaMismatch`` if ``path`` holds another model type."""
    parts = dict(spark.read.schema(_SCHEMA).parquet(path).collect())
    try:
        return _deserialize_parts(model_class, model_class.__name__, parts)
    except KeyError as missing_part:
        raise SchemaMismatch(
            f"{path} holds no {model_class.__name__}: it lacks {missing_part}"
        ) from None


def _fields(value_type: Any) -> dict[str, Any]:
    """Return the field types of a dataclass or named tuple, or an empty dict for any other type."""
    return (
        get_type_hints(value_type)
        if is_dataclass(value_type) or hasattr(value_type, "_fields")
        else {}
    )


def _serialize_parts(value: Any, name: str) -> Iterator[tuple[str, bytes]]:
    if fields := _fields(type(value)):
        for field in fields:
            yield from _serialize_parts(getattr(value, field), f"{name}.{field}")
    else:
        np.save(buffer := io.BytesIO(), value, allow_pickle=False)
        yield name, buffer.getvalue()


def _deserialize_parts(value_type: Any, name: str, parts: Mapping[str, bytes]) -> Any:
    if fields := _fields(value_type):
        return value_type(
            *(
                _deserialize_parts(field_type, f"{name}.{field}", parts)
                for field, field_type in fields.items()
            )
        )
    array = np.load(io.BytesIO(parts[name]), allow_pickle=False)
    return array if value_type is np.ndarray else array.tolist()
