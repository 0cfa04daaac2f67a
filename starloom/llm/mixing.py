"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only the DataFrame API.

If a source's target is 2.4 times its size, every document gets two guaranteed copies and the other
0.4 is sampled. Each document has an inclusion probability and a random draw. Documents are ranked by
the odds of the draw divided by the odds of inclusion, and a fixed-size sample is taken in that order.

Only sizes and draws are shuffled, in partitions that split even the largest source. The result is
one cutoff per source, which each document's rank is compared against to get its copy count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    WORD_PATTERN,
    document_id,
    text_of,
    uniform,
    unwrap_rows,
    wrap_rows,
)
from starloom.operators.running import OrderedGroups, after, before
from starloom.operators.skew import join_small
from starloom.scratch import Scratch, materialize


@dataclass(frozen=True)
class MixingConfig:
    """Configuration for mixing sources.

    ``share`` of the total word count is allocated to sources by weight. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the others by weight.

    Inclusion probabilities scale with size to the power ``length_bias``, capped at 1: a bias of 0
    makes them uniform and 1 proportional to size. The sample size is ``fixed`` before sampling, either
    in words, which meets the target to within half a document, or as the expected document count.
    """

    share: float = 1.0
    max_copies: int = 3
    length_bias: float = 0.5
    fixed: Literal["words", "documents"] = "words"
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or self.max_copies < 1
            or self.fixed not in ("words", "documents")
        ):
            raise ValueError(
                "need share >= 0, max_copies >= 1, and fixed 'words' or 'documents'"
            )


def compute_mixing_plan(
    documents: DataFrame, weights: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``copies`` to each row.

    ``weights`` has the columns ``source`` and ``weight``. Null is treated as a regular source, and
    a source without a positive weight gets zero copies.

    Draws depend only on the seed, id and text, so the result is deterministic and duplicate rows are
    sampled or skipped together. A text that is null or has no words gets only the guaranteed copies.
    """
    plan_columns = {
        name: F.col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unwrap_rows(_with_copy_counts(documents, weights, config), **plan_columns)


def resample_documents(
    documents: DataFrame, weights: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Return each row unchanged, repeated by its ``copies`` count from ``compute_mixing_plan``."""
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return unwrap_rows(
        _with_copy_counts(documents, weights, config).withColumn("repeat", repeats)
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order, nulls last."""
    sources = documents.select("source", _source_key().alias("key")).distinct()
    indexed = (
        OrderedGroups.of(sources, [], ["key"])
        .running(place=before(F.sum, F.lit(1)))
        .rows()
    )
    cycle_index = (F.col("place") % len(cycle)).cast("int")
    return indexed.select(
        "source", F.get(F.lit(list(cycle)), cycle_index).alias("weight")
    )


def _source_key() -> Column:
    """Return a null-safe string join key for ``source`` that sorts the null source last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("null")
    )


def _with_copy_counts(
    documents: DataFrame, weights: DataFrame, config: MixingConfig
) -> DataFrame:
    rows = wrap_rows(
        documents,
        source=_source_key(),
        size=F.regexp_count(text_of(), F.lit(WORD_PATTERN)).cast("bigint"),
        draw=uniform(F.lit(config.seed), document_id(), text_of()),
    )
    size, draw = F.col("size"), F.col("draw")
    size_weight = F.pow(size, config.length_bias)
    probability = F.least(F.col("level") * size_weight, F.lit(1.0))
    odds_ratio = F.try_divide(draw * (1 - probability), (1 - draw) * probability)
    rank = F.struct(odds_ratio.alias("odds_ratio"), draw)
    with Scratch(documents.sparkSession) as scratch:
        sampling_units = scratch.keep(
            rows.groupBy("source", size, draw).agg(F.count("*").alias("rows"))
        )
        quotas = _compute_quotas(scratch, sampling_units, weights, config)
        sampling_units = sampling_units.filter(size > 0)
        factors = scratch.keep(
            _compute_inclusion_factors(scratch, sampling_units, quotas, size_weight)
        )
        ranked = join_small(sampling_units, factors, ["source"], "inner").select(
            "source",
            rank.alias("rank"),
            probability.alias("probability"),
            (F.col("rows") * (size if config.fixed == "words" else 1)).alias("amount"),
        )
        plan = materialize(
            quotas.join(
                factors.join(_find_cutoff_ranks(ranked), "source"), "source", "left"
            )
        )
    sampled_copies = F.when((size > 0) & (rank <= F.col("cut_off")), 1).otherwise(0)
    copies = (F.col("certain") + sampled_copies).cast("int")
    return join_small(rows, plan, ["source"], "left").withColumn("copies", copies)


def _compute_quotas(
    scratch: Scratch,
    sampling_units: DataFrame,
    weights: DataFrame,
    config: MixingConfig,
) -> DataFrame:
    """Return each source's size, target, guaranteed copies (``certain``) and words to sample (``remain``)."""
    word_count = F.sum(F.col("size") * F.col("rows"))
    weights_by_source = weights.filter(F.col("weight") > 0).groupBy(
        _source_key().alias("source")
    )
    sources, total_words = scratch.keep_measured(
        sampling_units.groupBy("source")
        .agg(
            word_count.alias("source_size"),
            (word_count * config.max_copies).alias("capacity"),
        )
        .join(
            weights_by_source.agg(
                F.sum(F.col("weight").cast("double")).alias("weight")
            ),
            "source",
            "left",
        ),
        F.sum("source_size"),
    )
    word_budget = F.lit(float(config.share * (total_words or 0)))
    weighted_sources = sources.dropna(subset="weight").withColumn("total", word_budget)
    level = _solve_water_filling(weighted_sources, [], "source").first()["level"] or 0.0
    target = F.least(F.coalesce(F.col("weight") * level, F.lit(0.0)), "capacity")
    guaranteed_copies = F.coalesce(
        F.floor(F.try_divide(target, "source_size")), F.lit(0)
    )
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        guaranteed_copies.alias("certain"),
        (target - guaranteed_copies * F.col("source_size")).alias("remain"),
    )


def _compute_inclusion_factors(
    scratch: Scratch, sampling_units: DataFrame, quotas: DataFrame, size_weight: Column
) -> DataFrame:
    """Find the factor on ``size_weight`` at which each source's expected sampled words equal ``remain``."""
    capacities = sampling_units.groupBy("source", "size").agg(
        (F.sum("rows") * F.col("size")).alias("capacity")
    )
    totals = quotas.filter(F.col("remain") > 0).select(
        "source", F.col("remain").alias("total")
    )
    buckets = capacities.join(totals, "source").withColumn(
        "weight", F.col("capacity") * size_weight
    )
    return _solve_water_filling(scratch.keep(buckets), ["source"], "size")


def _solve_water_filling(
    buckets: DataFrame, group_keys: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Find the ``level`` at which ``least(level * weight, capacity)`` sums to ``total`` in each group.

    Buckets saturate in order of capacity per weight. Treating a prefix as saturated and allocating
    the rest by weight never overestimates the level and is exact for the correct prefix, so the
    maximum over all prefixes is the solution.
    """
    with_saturation = buckets.withColumn("full_at", F.col("capacity") / F.col("weight"))
    running_sums = OrderedGroups.of(
        with_saturation, group_keys, ["full_at", tiebreaker]
    ).running(
        full=before(F.sum, F.col("capacity")), later=after(F.sum, F.col("weight"))
    )
    level = (F.col("total") - F.col("full")) / (F.col("weight") + F.col("later"))
    return running_sums.rows().groupBy(*group_keys).agg(F.max(level).alias("level"))


def _find_cutoff_ranks(ranked: DataFrame) -> DataFrame:
    """Return each source's cutoff: the rank whose running total is closest to the expected sample size."""
    ordered = OrderedGroups.of(ranked, ["source"], ["rank"])
    # Sum as decimals so the result does not depend on row order.
    expected_size = F.sum(
        (F.col("probability") * F.col("amount")).cast("decimal(28, 9)")
    )
    sample_sizes = (
        ordered.rows().groupBy("source").agg(expected_size.alias("sample_size"))
    )
    running_totals = ordered.running(ahead=before(F.sum, F.col("amount"))).rows()
    sampled = join_small(
        running_totals, sample_sizes, ["source"], "inner", ordered.rows()
    ).filter(F.col("ahead") + F.col("amount") / 2 <= F.col("sample_size"))
    return sampled.groupBy("source").agg(F.max("rank").alias("cut_off"))
