"""Bitsets for low-cardinality ids, such as products, packed 64 per row.

When a set is joined to many rows, such as an account's products to its holders, packing it avoids
a join fan-out of one row per pair.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.skew import join_small
from starloom.scratch import materialize

# Number of hash buckets (lanes) in which ids are numbered independently.
_LANES = 4


def assign_bit_positions(df: DataFrame, id_col: str) -> DataFrame:
    """Assign each distinct ``id_col`` value a ``word`` index and a unique ``bit`` in that word."""
    position = F.row_number().over(Window.partitionBy("lane").orderBy(id_col)) - 1
    return materialize(
        df.select(id_col)
        .distinct()
        .withColumn("lane", F.pmod(F.xxhash64(id_col), F.lit(_LANES)))
        .withColumn("place", position)
        .selectExpr(
            id_col,
            f"place DIV 64 * {_LANES} + lane AS word",
            "shiftleft(1L, place % 64) AS bit",
        )
    )


def pack_bitsets(df: DataFrame, keys: Sequence[str], positions: DataFrame) -> DataFrame:
    """Pack ids into one ``bits`` mask per key and ``word``. Use ``bit_or`` to union the sets."""
    joined = join_small(df, positions, positions.columns[:1], "inner")
    return joined.groupBy(*keys, "word").agg(F.bit_or("bit").alias("bits"))
