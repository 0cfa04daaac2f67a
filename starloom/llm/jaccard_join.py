"""Cluster near duplicates with an exact n-gram Jaccard join that uses vertical partitioning.

The global n-gram ordering is range-partitioned into fragments, which splits every set into segments
(Rong et al., 2017). A pair's overlap is computed per fragment and then summed.

Candidate pairs come from prefix filtering: similar sets always share one of their rarest n-grams.
Candidates are verified in rounds. The first round uses a few pivots per n-gram and merges the
resulting edges into connected components; later rounds use more pivots but skip pairs that are
already connected. The clusters match those of an all-pairs comparison, but a large cluster costs
only a few comparisons per member. Every join reads materialized tables, so adaptive query execution
can split the skewed partitions of frequent n-grams and heavily used pivots.
"""

import math
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import EDGE_COLUMNS, merge_components
from starloom.llm.corpus import (
    ROW_COLUMN,
    WORD_PATTERN,
    document_id,
    text_of,
    uniform,
    unwrap_rows,
    wrap_rows,
)
from starloom.llm.shingle_sets import PARITY_WORDS, build_shingle_sets, text_digest
from starloom.operators.skew import join_skewed, disable_broadcast
from starloom.scratch import Scratch, freeing_shuffles, materialize

_INITIAL_PIVOTS = 3
_PIVOT_GROWTH = 32
_POSTING_COLUMNS = ("node", "label", "size", "unshared", "parity", "remaining")


def cluster_near_duplicates(
    documents: DataFrame, n: int = 5, threshold: float = 0.75, num_fragments: int = 8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    A document's shingle set is its distinct word n-grams, with A-Z lowercased; a text shorter than
    ``n`` words is one shingle. Two documents share an edge if their Jaccard similarity is at least
    ``threshold``. N-grams are compared by 57-bit hashes. ``num_fragments`` affects only performance.

    A text that is null or has no words matches nothing. Each row is a document, regardless of its
    id; a cluster in which all ids are null has a null ``component_id``.
    """
    clusters = _cluster_distinct_texts(documents, n, threshold, num_fragments)
    rows = wrap_rows(documents, digest=text_digest(), doc_id=document_id())
    is_empty = F.col("size") == 0
    return unwrap_rows(
        join_skewed(rows, clusters, ["digest"], "left"),
        n_shingles=F.col("size"),
        component_id=F.when(is_empty, F.col("doc_id")).otherwise(F.col("component_id")),
    )


def drop_near_duplicates(
    documents: DataFrame, n: int = 5, threshold: float = 0.75, num_fragments: int = 8
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster: the one with the minimum id.

    Ties are broken by row content, so the result is deterministic. All rows without words are kept.
    """
    clusters = _cluster_distinct_texts(documents, n, threshold, num_fragments)
    rows = wrap_rows(documents, digest=text_digest(), doc_id=document_id())
    sort_key = F.struct(
        F.isnull("doc_id"), "doc_id", F.xxhash64(F.col(ROW_COLUMN).cast("string"))
    )
    deduplicated = rows.groupBy("digest").agg(
        F.min_by(ROW_COLUMN, sort_key).alias(ROW_COLUMN)
    )
    representatives = clusters.filter(F.col("leads") & (F.col("size") > 0))
    representative_rows = unwrap_rows(
        deduplicated.join(representatives, "digest", "left_semi")
    )
    return representative_rows.union(documents.filter(~text_of().rlike(WORD_PATTERN)))


def find_similar_pairs(
    documents: DataFrame, n: int = 5, threshold: float = 0.75, num_fragments: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``other_doc_id`` and ``similarity`` for each similar pair of distinct texts.

    Each text is identified by its ``text_id`` from ``count_near_duplicates``, smaller id first. The
    number of pairs is quadratic in cluster size; use ``cluster_near_duplicates`` for grouping.
    """
    spark = documents.sparkSession
    min_similarity = _validate_threshold(n, threshold, num_fragments)
    with freeing_shuffles(spark), Scratch(spark) as scratch:
        sets = build_shingle_sets(scratch, documents, n, min_similarity)
        edges = _find_all_edges(scratch, sets, min_similarity, num_fragments)
        ids = sets.select("node", "doc_id")
        edges_with_ids = edges.join(ids, "node").join(
            ids.toDF("other_node", "other_id"), "other_node"
        )
        sorted_ids = F.sort_array(F.array("doc_id", "other_id"))
        similarity = F.col("overlap") / (F.col("sizes") - F.col("overlap"))
        pairs = edges_with_ids.select(sorted_ids[0], sorted_ids[1], similarity)
        return materialize(pairs.toDF("doc_id", "other_doc_id", "similarity"))


def count_near_duplicates(
    documents: DataFrame, n: int = 5, threshold: float = 0.75, num_fragments: int = 8
) -> DataFrame:
    """Add ``text_id``, the minimum id among a row's exact duplicates, and ``n_links``.

    ``n_links`` is the number of other rows directly similar to the row. Exact duplicates, including
    repeated rows, are counted without generating pairs; distinct texts cost the same as in
    ``find_similar_pairs``. A text that is null or has no words has a count of zero.
    """
    spark = documents.sparkSession
    min_similarity = _validate_threshold(n, threshold, num_fragments)
    rows = wrap_rows(documents, digest=text_digest())
    with freeing_shuffles(spark), Scratch(spark) as scratch:
        sets = build_shingle_sets(scratch, documents, n, min_similarity)
        copy_counts = rows.groupBy("digest").agg(F.count("*").alias("copies"))
        texts = scratch.keep(
            sets.select("node", "digest", "doc_id", "size").join(copy_counts, "digest")
        )
        edges = _find_all_edges(scratch, sets, min_similarity, num_fragments)
        symmetric_edges = edges.select("node", "other_node").union(
            edges.select("other_node", "node")
        )
        other_counts = texts.select(F.col("node").alias("other_node"), "copies")
        neighbour_counts = (
            symmetric_edges.join(other_counts, "other_node")
            .groupBy("node")
            .agg(F.sum("copies"))
        )
        n_links = F.when(
            F.col("size") > 0, F.col("copies") - 1 + F.nvl("near", F.lit(0))
        )
        link_counts = materialize(
            texts.join(neighbour_counts.toDF("node", "near"), "node", "left").select(
                "digest", "doc_id", n_links.otherwise(0).alias("n_links")
            )
        )
    joined = join_skewed(rows, link_counts, ["digest"], "left")
    return unwrap_rows(joined, text_id=F.col("doc_id"), n_links=F.col("n_links"))


def _validate_threshold(n: int, threshold: float, num_fragments: int) -> Fraction:
    if not (0 < threshold <= 1 and n >= 1 and num_fragments >= 1):
        raise ValueError(
            "threshold must lie in (0, 1], and n and fragments must be at least 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _cluster_distinct_texts(
    documents: DataFrame, n: int, threshold: float, num_fragments: int
) -> DataFrame:
    """Return the set ``size``, ``component_id`` and representative flag (``leads``) per ``digest``."""
    spark = documents.sparkSession
    min_similarity = _validate_threshold(n, threshold, num_fragments)
    with freeing_shuffles(spark), Scratch(spark) as scratch:
        sets = build_shingle_sets(scratch, documents, n, min_similarity)
        labels = _label_components(
            scratch, sets.filter(F.size("ranks") > 0), min_similarity, num_fragments
        )
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
        representatives = scratch.keep(
            labels.groupBy("label").agg(F.min(sort_key).alias("leader"))
        )
        joined = sets.join(
            labels.join(representatives, "label").select("node", "leader"),
            "node",
            "left",
        )
        representative = F.coalesce("leader", sort_key)
        return materialize(
            joined.select(
                "digest",
                "size",
                representative["doc_id"].alias("component_id"),
                (representative["digest"] == F.col("digest")).alias("leads"),
            )
        )


def _find_all_edges(
    scratch: Scratch, sets: DataFrame, least: Fraction, num_fragments: int
) -> DataFrame:
    """Return each similar pair of sets once, using a single round with every set as a pivot."""
    sets = sets.filter(F.size("ranks") > 0)
    postings = _build_prefix_postings(sets, least)
    postings = scratch.keep(
        _prune_postings(
            postings, scratch.keep(_find_cross_component_ranks(postings)), least
        )
    )
    pairs = scratch.keep(_generate_candidate_pairs(postings, math.inf, least))
    return scratch.keep(
        _verified(pairs, scratch.keep(_split_into_segments(sets, num_fragments)), least)
    )


def _label_components(
    scratch: Scratch, sets: DataFrame, least: Fraction, num_fragments: int
) -> DataFrame:
    """Return each set's ``node``, ``doc_id``, ``digest`` and connected component ``label``."""
    labels = sets.select("node", "doc_id", "digest", F.col("node").alias("label"))
    segments = scratch.keep(_split_into_segments(sets, num_fragments))
    postings = _build_prefix_postings(sets, least)
    num_pivots = _INITIAL_PIVOTS
    while True:
        shared_ranks, max_outsiders = scratch.keep_measured(
            _find_cross_component_ranks(postings), F.max("outsiders")
        )
        if not max_outsiders:
            return labels
        postings = scratch.keep(_prune_postings(postings, shared_ranks, least))
        pairs = scratch.keep(_generate_candidate_pairs(postings, num_pivots, least))
        edges = _verified(pairs, segments, least).select(*EDGE_COLUMNS)
        labels = merge_components(scratch, labels, edges)
        if max_outsiders <= num_pivots:
            return labels
        pending = postings.filter(F.col("outsiders") > num_pivots).drop("label")
        postings = (
            disable_broadcast(pending)
            .join(labels, "node")
            .select("rank", *_POSTING_COLUMNS)
        )
        num_pivots *= _PIVOT_GROWTH


def _split_into_segments(sets: DataFrame, num_fragments: int) -> DataFrame:
    """Split every set at the same rank boundaries, using quantiles to balance the fragments."""
    sampled_ranks = sets.select(
        F.get("ranks", (uniform("digest") * F.size("ranks")).cast("int"))
    )
    quantiles = [i / num_fragments for i in range(1, num_fragments + 1)]
    boundaries = sorted(
        set(
            map(
                int,
                sampled_ranks.toDF("rank").approxQuantile("rank", quantiles, 0.01)[:-1],
            )
        )
    )

    def filter_ranks(lower: int, upper: int) -> Column:
        return F.filter("ranks", lambda rank: (rank > lower) & (rank <= upper))

    segments = F.array(
        *(filter_ranks(*bounds) for bounds in pairwise([-1, *boundaries, 2**63 - 1]))
    )
    exploded = sets.select("node", F.posexplode(segments).alias("fragment", "segment"))
    return exploded.filter(F.size("segment") > 0)


def _build_prefix_postings(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return a posting for each ``rank`` that could be the first a set shares with a similar set.

    ``remaining`` counts the set's n-grams from that rank onwards, an upper bound on the overlap.
    """
    min_overlap = F.expr(
        f"(size * {least.numerator} + {least.denominator - 1}) div {least.denominator}"
    )
    prefix = F.slice("ranks", 1, (F.size("ranks") - min_overlap + 1).cast("int"))
    labelled_sets = sets.withColumns(
        {"label": F.col("node"), "shared": F.size("ranks")}
    )
    postings = labelled_sets.select(
        "*", F.posexplode(prefix).alias("place", "rank")
    ).withColumns(
        {
            "unshared": F.col("size") - F.col("shared"),
            "remaining": (F.col("shared") - F.col("place")).cast("bigint"),
        }
    )
    return postings.select("rank", *_POSTING_COLUMNS)


def _find_cross_component_ranks(postings: DataFrame) -> DataFrame:
    """Return ranks that span components, with the largest component and the set count outside it.

    The ``hub`` is the set with the fewest rarer n-grams, such as the original of edited copies.
    """
    component_stats = postings.groupBy("rank", "label").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("size"),
        F.min("node").alias("node"),
        F.min(F.col("size") - F.col("remaining") + uniform("node")).alias("rarer"),
    )
    rank_stats = component_stats.groupBy("rank").agg(
        F.max_by("label", F.col("holders") + uniform("label")).alias("largest_class"),
        (F.sum("holders") - F.max("holders")).alias("outsiders"),
        F.min("size").alias("least_size"),
        F.min_by("node", "rarer").alias("hub"),
    )
    return rank_stats.filter(F.col("outsiders") > 0)


def _prune_postings(
    postings: DataFrame, shared_ranks: DataFrame, least: Fraction
) -> DataFrame:
    """Keep postings of cross-component ranks that could match at least the rank's smallest set."""
    could_match = _meets_threshold(
        F.col("remaining"), F.col("size") + F.col("least_size"), least
    )
    return disable_broadcast(postings).join(shared_ranks, "rank").filter(could_match)


def _generate_candidate_pairs(
    postings: DataFrame, num_pivots: float, least: Fraction
) -> DataFrame:
    """Pair each rank's hub and about ``num_pivots`` sampled sets with its sets in other components.

    Pivots are sampled from outside the rank's largest component. Every unconnected pair includes
    such a set, so a rank with at most ``num_pivots`` of them needs no further rounds.
    """
    is_outside_largest = F.col("label") != F.col("largest_class")
    is_sampled = uniform("node") * F.col("outsiders") <= num_pivots
    postings = postings.withColumn(
        "pivot", is_outside_largest & is_sampled | (F.col("node") == F.col("hub"))
    )
    other_columns = (F.col(name).alias(f"other_{name}") for name in _POSTING_COLUMNS)
    pairs = disable_broadcast(postings).join(
        postings.filter("pivot").select("rank", *other_columns), "rank"
    )

    total_size = F.col("size") + F.col("other_size")
    min_difference = F.col("unshared") + F.col("other_unshared")
    for word in range(PARITY_WORDS):
        min_difference += F.bit_count(
            F.col("parity")[word].bitwiseXOR(F.col("other_parity")[word])
        )
    max_overlap = F.least(
        "remaining", "other_remaining", F.shiftright(total_size - min_difference, 1)
    )
    # Either set may be the pivot for some rank, so order the endpoints before deduplicating.
    endpoints = [F.array("node", "label"), F.array("other_node", "other_label")]
    first = F.least(*endpoints)
    second = F.greatest(*endpoints)
    return (
        pairs.filter(F.col("label") != F.col("other_label"))
        .filter(~F.col("pivot") | (F.col("node") < F.col("other_node")))
        .filter(_meets_threshold(max_overlap, total_size, least))
        .select(first[0], second[0], first[1], second[1], total_size)
        .toDF("node", "other_node", *EDGE_COLUMNS, "sizes")
        .distinct()
    )


def _verified(pairs: DataFrame, segments: DataFrame, least: Fraction) -> DataFrame:
    """Sum each pair's ``overlap`` across fragments and keep the pairs that meet the threshold."""
    other_segments = segments.toDF("other_node", "fragment", "other_segment")
    joined = pairs.join(disable_broadcast(segments), "node")
    joined = joined.join(disable_broadcast(other_segments), ["other_node", "fragment"])
    partial_overlap = F.size(F.array_intersect("segment", "other_segment"))
    overlaps = joined.groupBy(pairs.columns).agg(
        F.sum(partial_overlap).alias("overlap")
    )
    return overlaps.filter(_meets_threshold(F.col("overlap"), F.col("sizes"), least))


def _meets_threshold(overlap: Column, total_size: Column, least: Fraction) -> Column:
    """Check the Jaccard threshold in integer arithmetic; ``total_size`` is the sum of both set sizes."""
    return overlap * least.denominator >= (total_size - overlap) * least.numerator
