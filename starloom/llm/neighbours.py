"""Approximate nearest neighbour search by inner product, using distributed multi-probe LSH.

Hash buckets are partitioned into cells. Each query is routed only to the cells of the buckets it
probes. Within a cell, candidates from all hash tables are deduplicated and scored exactly, and the
per-cell top-k results are then merged. Cells with too many vectors or queries are salted, so
buckets are never truncated.

Input DataFrames have ``vec_id`` and ``embedding`` columns. A row is ignored if its id is null, or
if its vector is null, is zero, differs from the most common dimension, or has a null or non-finite
component. Rows are deduplicated by id, keeping the lexicographically greatest vector.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import expand_group_indices, sizes_to_offsets, find_runs
from starloom.llm.corpus import bounded_sample
from starloom.llm.multiprobe import HashTables, TuningSample
from starloom.operators.skew import HotKeys
from starloom.scratch import Scratch, materialize

logger = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_ENTRIES_PER_CELL = 12_000
_ROWS_PER_BLOCK = 512
_TUNING_VECTORS = 2_000


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is
    the double-precision inner product, with ties broken by the smaller id. A query never matches
    its own id, and matches all other vectors if there are at most ``k``. Empty inputs produce no
    rows. To search the same vectors repeatedly, reuse the result of ``build_index``.
    """
    index = build_index(vectors, queries, k, recall)
    if index is None:
        return vectors.sparkSession.createDataFrame([], RESULT_SCHEMA)
    return index.search(queries, k)


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index storing each vector once per hash table, with its ``bucket`` and ``cell``.

    ``trial_recall`` is the recall measured during tuning.
    """

    tables: HashTables
    entries: DataFrame
    cells: int
    trial_recall: float

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Search the index. See ``nearest_neighbours`` for the output format.

        Queries with fewer than ``k`` candidates in their buckets fall back to a full scan.
        """
        queries = _filter_valid_vectors(queries).filter(
            F.size("vector") == len(self.tables.directions) - 1
        )
        with Scratch(queries.sparkSession) as scratch:
            queries = scratch.keep(_deduplicate_by_id(queries))
            schema = f"{queries.schema.toDDL()}, cell bigint, buckets array<bigint>"
            probes = queries.mapInArrow(
                partial(_generate_probes, self.tables, self.cells), schema
            )
            results = scratch.keep(self._best(self.entries, scratch.keep(probes), k))
            complete = results.filter(F.size("hits") == k)
            incomplete, num_incomplete = scratch.keep_measured(
                queries.join(complete, "id", "anti"), F.count("*")
            )
            if num_incomplete:
                cell = F.explode(
                    F.sequence(F.lit(0).cast("bigint"), F.lit(self.cells - 1))
                )
                full_scan_probes = incomplete.withColumn("cell", cell)
                complete = complete.union(
                    self._best(self.entries.filter("table = 0"), full_scan_probes, k)
                )
            ranked = complete.select("id", F.posexplode("hits").alias("place", "hit"))
            return materialize(
                ranked.select(
                    F.col("id").alias("query_id"),
                    (F.col("place") + 1).alias("rank"),
                    F.col("hit.id").alias("vec_id"),
                    (-F.col("hit.cost")).alias("score"),
                )
            )

    def _best(self, entries: DataFrame, probes: DataFrame, k: int) -> DataFrame:
        """Return each query's top-k ``hits`` across all the cells it probes."""
        group_keys = ["cell"]
        entry_skew = HotKeys.find(entries, ["cell"])
        probe_skew = HotKeys.find(probes, ["cell"])
        if entry_skew.slices:
            entries = entry_skew.spread(entries, "part")
            probes = entry_skew.repeat(probes, "part")
            group_keys.append("part")
        if probe_skew.slices:
            entries = probe_skew.repeat(entries, "shift")
            probes = probe_skew.spread(probes, "shift")
            group_keys.append("shift")
        per_cell = (
            entries.groupBy(*group_keys)
            .cogroup(probes.groupBy(*group_keys))
            .applyInArrow(
                lambda cell_entries, cell_probes: _rerank(k, cell_entries, cell_probes),
                "id bigint, hits array<struct<cost: double, id: bigint>>",
            )
        )
        # A vector appears at most once per hash table, so this prefix contains the distinct top k.
        top_hits = F.slice(F.sort_array("hits"), 1, k * len(self.tables.multipliers))
        merged = per_cell.groupBy("id").agg(
            F.flatten(F.collect_list("hits")).alias("hits")
        )
        return merged.withColumn("hits", F.slice(F.array_distinct(top_hits), 1, k))


def build_index(
    vectors: DataFrame,
    typical_queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 8,
    max_tuning_queries: int = 200,
    seed: int = 0,
) -> VectorIndex | None:
    """Build an index over all vectors, or return None if there are no valid vectors or queries.

    Tuning selects the cheapest combination of hashes per table and probes per query that reaches
    ``recall`` on up to ``max_tuning_queries`` of the typical queries. Recall is measured against a
    brute-force search over all vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    dimensions = vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    dims_match = F.size("vector") == F.lit(dimensions)
    query_sample = bounded_sample(
        _filter_valid_vectors(typical_queries).filter(dims_match), max_tuning_queries
    ).toArrow()
    if not len(query_sample):
        return None
    with Scratch(spark) as scratch:
        vectors = scratch.keep(_deduplicate_by_id(vectors.filter(dims_match)))
        num_vectors, max_norm = vectors.agg(
            F.count("*"),
            F.max(F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))),
        ).first()
        tuned, trial_recall = _build_tuning_sample(
            vectors, num_vectors, query_sample, k
        ).cheapest(tables, max_norm, recall, seed)
        logger.info(
            "%d probes a table give a recall of %.3f in the trial",
            tuned.probes,
            trial_recall,
        )
        cells = math.ceil(num_vectors * tables / _ENTRIES_PER_CELL)
        schema = f"{vectors.schema.toDDL()}, table bigint, bucket bigint, cell bigint"
        entries = materialize(
            vectors.mapInArrow(partial(_assign_buckets, tuned, cells), schema)
        )
    return VectorIndex(tuned, entries, cells, trial_recall)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("bigint"), "embedding").toDF("id", "vector")
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.max("vector").alias("vector"))


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column to a float64 matrix. Requires at least one row."""
    values = pa.table(rows)["vector"].combine_chunks().flatten()
    return np.asarray(values, np.float64).reshape(len(rows), -1)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, _ROWS_PER_BLOCK)
            for offset in range(0, len(batch), _ROWS_PER_BLOCK)
        )


def _build_tuning_sample(
    vectors: DataFrame, num_vectors: int, query_sample: pa.Table, k: int
) -> TuningSample:
    """Compute ground-truth neighbours for the sampled queries in one pass over all vectors."""
    queries = _to_matrix(query_sample)
    query_ids = query_sample["id"].to_numpy()

    def find_top_hits_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = queries @ _to_matrix(batch).T
            top_idx = np.argpartition(-scores, min(k, len(batch) - 1), axis=1)[
                :, : k + 1
            ]
            query_idx = np.repeat(np.arange(len(queries)), top_idx.shape[1])
            hit_idx = top_idx.ravel()
            hits = batch.take(hit_idx).append_column("query", pa.array(query_idx))
            hits = hits.append_column("score", pa.array(scores[query_idx, hit_idx]))
            yield hits.filter(hits["id"].to_numpy() != query_ids[query_idx])

    schema = f"{vectors.schema.toDDL()}, query bigint, score double"
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "id")
    )
    ranked = vectors.mapInArrow(find_top_hits_per_batch, schema).withColumn(
        "rank", rank
    )
    ground_truth = ranked.filter(F.col("rank") <= k).toArrow()
    vector_sample = _to_matrix(bounded_sample(vectors, _TUNING_VECTORS).toArrow())
    neighbours = _to_matrix(ground_truth) if len(ground_truth) else vector_sample[:0]
    return TuningSample(
        queries,
        neighbours,
        ground_truth["query"].to_numpy(),
        vector_sample,
        num_vectors / len(vector_sample),
    )


def _assign_buckets(
    tables: HashTables, cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        buckets = tables.buckets(_to_matrix(block))
        row_idx, table_idx = np.indices(buckets.shape).reshape(2, -1)
        columns = [
            *block.take(row_idx).columns,
            table_idx,
            buckets.ravel(),
            buckets.ravel() % cells,
        ]
        yield pa.record_batch(columns, [*block.schema.names, "table", "bucket", "cell"])


def _generate_probes(
    tables: HashTables, cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed cell, listing the buckets to probe in that cell."""
    for block in _iter_blocks(batches):
        buckets = tables.probe_sequence(_to_matrix(block)).reshape(len(block), -1)
        row_idx = np.repeat(np.arange(len(block)), buckets.shape[1])
        buckets = np.take_along_axis(
            buckets, np.argsort(buckets % cells, axis=1), axis=1
        ).ravel()
        starts, sizes = find_runs(row_idx, buckets % cells)
        bucket_lists = pa.ListArray.from_arrays(sizes_to_offsets(sizes), buckets)
        columns = [
            *block.take(row_idx[starts]).columns,
            buckets[starts] % cells,
            bucket_lists,
        ]
        yield pa.record_batch(columns, [*block.schema.names, "cell", "buckets"])


def _rerank(k: int, entries: pa.Table, probes: pa.Table) -> pa.Table:
    """Return each query's top-k hits within one cell, sorted by ``cost`` (the negated score)."""
    costs = []
    hit_ids = []
    query_ids = probes["id"].to_numpy()
    if len(entries) and len(probes):
        ids, first_idx, inverse_idx = np.unique(
            entries["id"], return_index=True, return_inverse=True
        )
        matrix = _to_matrix(entries.take(first_idx))
        for query_id, query, entry_idx in zip(
            query_ids, _to_matrix(probes), _find_candidates(entries, probes)
        ):
            candidates = np.flatnonzero(np.bincount(inverse_idx[entry_idx]) > 0)
            candidates = candidates[ids[candidates] != query_id]
            # Unlike matmul, einsum gives identical vectors exactly equal scores.
            cost = -np.einsum("ij,j->i", matrix.take(candidates, axis=0), query)
            top_with_ties = np.flatnonzero(
                cost <= np.sort(cost)[:k].max(initial=-np.inf)
            )
            top_idx = top_with_ties[np.argsort(cost[top_with_ties], kind="stable")[:k]]
            costs.append(cost[top_idx])
            hit_ids.append(ids[candidates[top_idx]])
    hits = pa.StructArray.from_arrays(
        [np.concatenate([[], *costs]), np.concatenate([query_ids[:0], *hit_ids])],
        ["cost", "id"],
    )
    hit_lists = pa.ListArray.from_arrays(
        sizes_to_offsets([len(query_hits) for query_hits in hit_ids]), hits
    )
    return pa.table({"id": query_ids[: len(hit_ids)], "hits": hit_lists})


def _find_candidates(entries: pa.Table, probes: pa.Table) -> Iterator[np.ndarray]:
    """Yield the entry indices in each probe's buckets, or all indices if ``buckets`` is absent."""
    order = np.argsort(entries["bucket"].to_numpy())
    if "buckets" not in probes.column_names:
        yield from [order] * len(probes)
        return
    entry_buckets = entries["bucket"].to_numpy()[order]
    probe_buckets = probes["buckets"].combine_chunks()
    starts = np.searchsorted(entry_buckets, probe_buckets.values)
    sizes = np.searchsorted(entry_buckets, probe_buckets.values, "right") - starts
    for lo, hi in pairwise(probe_buckets.offsets.to_pylist()):
        bucket_idx, positions = expand_group_indices(sizes[lo:hi])
        yield order[starts[lo:hi][bucket_idx] + positions]
