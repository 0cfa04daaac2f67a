"""Incremental connected components for batches of edges that mostly form small, dense clusters.

Each task runs union-find on a bounded partition of the edges, and only edges that still connect
different components go into the next iteration. Leaders are chosen by a hash that is reseeded each
iteration, so the number of iterations is logarithmic even for a chain of ordered ids.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import mix64
from starloom.scratch import Scratch

EDGES_PER_TASK = 500_000
EDGE_COLUMNS = ("label", "other_label")


def merge_components(
    scratch: Scratch,
    components: DataFrame,
    edges: DataFrame,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Assign one ``label`` to all rows of ``components`` whose labels are connected by ``edges``.

    ``edges`` has the columns ``EDGE_COLUMNS``. All join inputs are materialized so that adaptive
    query execution can split partitions with skewed labels.
    """
    for seed in count():
        cross_edges = edges.filter(F.col("label") != F.col("other_label"))
        edges, edge_count = scratch.keep_measured(cross_edges, F.count("*"))
        if not edge_count:
            break
        leaders = scratch.keep(
            edges.repartition(math.ceil(edge_count / links_per_task))
            .mapInArrow(
                partial(_find_local_leaders, seed),
                "label bigint, leader bigint, draw bigint",
            )
            .groupBy("label")
            .agg(F.min_by("leader", "draw").alias("leader"))
        )
        components = scratch.keep(_relabel(components, leaders, "label"))
        edges = _relabel(_relabel(edges, leaders, "label"), leaders, "other_label")
    return components


def _relabel(df: DataFrame, leaders: DataFrame, column: str) -> DataFrame:
    joined = df.join(leaders.toDF(column, "leader"), column, "left")
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")


def _find_local_leaders(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each label to the label with the smallest hash in its partition-local component."""
    edge_arrays = [
        np.stack([batch[name].to_numpy() for name in EDGE_COLUMNS]) for batch in batches
    ]
    endpoints = np.concatenate([np.zeros((2, 0), np.int64), *edge_arrays], axis=1)
    endpoint_hashes = mix64(mix64(endpoints.view(np.uint64)) + seed).view(np.int64)
    hashes, first_seen, inverse = np.unique(
        endpoint_hashes, return_index=True, return_inverse=True
    )
    labels = endpoints.ravel()[first_seen]
    parents = np.arange(len(hashes))
    while np.diff(roots := parents[inverse], axis=0).any():
        np.minimum.at(parents, roots.max(0), roots.min(0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    yield pa.record_batch(
        {"label": labels, "leader": labels[parents], "draw": hashes[parents]}
    )
