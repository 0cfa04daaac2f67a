"""Hash functions for classification ids and change-detection fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fingerprint format: asterisk-delimited values, with a dollar sign as the null placeholder.
FINGERPRINT_SEPARATOR = "*"
NULL_PLACEHOLDER = "$"
# Classification format: pipe-delimited prefix, scheme and value.
CLASSIFICATION_PREFIX = "CL"
CLASSIFICATION_SEPARATOR = "|"


def sha256_hex(text: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of UTF-8 text, or null for null input."""
    return F.sha2(text, 256)


def concat_separated(separator: str, columns: Sequence[Column]) -> Column:
    """Concatenate columns with a separator, skipping nulls."""
    return F.concat_ws(separator, *columns)


def concat_strings(columns: Sequence[Column]) -> Column:
    """Concatenate columns, returning null if any of them is null."""
    return F.concat(*columns)


def to_string_or_default(value: Column, default: str = NULL_PLACEHOLDER) -> Column:
    """Cast a value of any type to string, replacing null with ``default``."""
    return F.coalesce(value.cast("string"), F.lit(default))


def row_fingerprint(columns: Sequence[Column]) -> Column:
    """Compute an order-sensitive hash of the given columns.

    Values are not escaped, so null collides with ``'$'``, and ``('a*', 'b')`` with
    ``('a', '*b')``. Dimension loads therefore compare values rather than fingerprints.
    """
    string_columns = [to_string_or_default(column) for column in columns]
    return sha256_hex(concat_separated(FINGERPRINT_SEPARATOR, string_columns))


def classification_text(scheme: Column, value: Column) -> Column:
    """Build a classification's readable name, such as ``CL|AR_X_PD_TP|MASTER_PRODUCT``."""
    separator = F.lit(CLASSIFICATION_SEPARATOR)
    return concat_strings(
        [F.lit(CLASSIFICATION_PREFIX), separator, scheme, separator, value]
    )


def classification_id(scheme: Column, value: Column) -> Column:
    """Compute the hashed classification id used in the source tables.

    Spark constant-folds it for literal inputs, so a filter on it can be pushed down to the scan.
    """
    return sha256_hex(classification_text(scheme, value))
