"""Sources that store only their current state and use their own table and column names."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.errors import ConfigurationError, SchemaMismatch
from starloom.operators.snapshots import project_rename, union_all
from starloom.sources.catalog import Sources
from starloom.sources.schemas import SOURCE_SCHEMAS, check_schema

_METADATA_COLUMNS = ("snap_dt", "ld_ts")


@dataclass(frozen=True)
class TableMapping:
    """An upstream table of a source, mapping declared column names to any that differ upstream."""

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)


SourceMapping = Mapping[str, Sequence[TableMapping]]


def read_mapping(path: str) -> SourceMapping:
    """Read a JSON mapping such as ``{"ri": [{"table": "item", "columns": {"ri_id": "id"}}]}``."""
    try:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        return {
            name: [TableMapping(**spec) for spec in specs]
            for name, specs in config.items()
        }
    except (ValueError, TypeError, AttributeError) as error:
        raise ConfigurationError(
            f"{path} is not a mapping of sources: {error}"
        ) from error


class CurrentStateSources(Sources):
    """Sources backed by undated tables, each treated as a full snapshot for ``day``.

    ``tables`` is a mapping or function that looks up the caller's tables by name. Each source is
    the union of its upstream tables in ``mapping``, defaulting to the table of the same name.
    Column matching is case-insensitive, and a missing table or column raises an error.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame] | Callable[[str], DataFrame],
        day: date,
        mapping: SourceMapping | None = None,
    ) -> None:
        self._read = tables if callable(tables) else tables.__getitem__
        self._day = day
        self._mapping = mapping or {}
        self._tables: dict[str, DataFrame] = {}
        if unknown := sorted(set(self._mapping) - set(SOURCE_SCHEMAS)):
            raise ConfigurationError(
                f"the mapping names unknown sources: {', '.join(unknown)}"
            )

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            schema = StructType.fromDDL(SOURCE_SCHEMAS[name])
            mappings = self._mapping.get(name) or [TableMapping(name)]
            self._tables[name] = union_all(
                self._dated(mapping, schema) for mapping in mappings
            )
        return self._tables[name]

    def _dated(self, mapping: TableMapping, schema: StructType) -> DataFrame:
        try:
            df = self._read(mapping.table)
        except (KeyError, AnalysisException) as error:
            raise SchemaMismatch(f"the table {mapping.table} is missing") from error
        upstream_fields = {
            col.name: StructField(
                mapping.columns.get(col.name, col.name).lower(), col.dataType
            )
            for col in schema
            if col.name not in _METADATA_COLUMNS
        }
        check_schema(
            mapping.table, df.schema, StructType(list(upstream_fields.values())).toDDL()
        )
        column_indexes = {
            column.lower(): index for index, column in enumerate(df.columns)
        }
        columns = {
            name: df[column_indexes[col.name]] for name, col in upstream_fields.items()
        }
        metadata = {
            "snap_dt": F.lit(self._day),
            "ld_ts": F.lit(self._day).cast("timestamp_ntz"),
        }
        return project_rename(df, columns | metadata).select(schema.names)
