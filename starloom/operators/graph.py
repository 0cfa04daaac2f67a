"""Graph traversal to arbitrary depth. Edges are rows with non-null ``source`` and ``target``.

Each operator runs O(log depth) iterations, terminates on cyclic graphs, and checkpoints every
iteration to shared storage, so losing an executor recomputes at most one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_inner, join_lookup
from starloom.operators.skew import join_skewed
from starloom.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbour with ``component``, its component's smallest id.

    Each iteration assigns every node to the lowest-hash node among itself and its neighbours. This
    contracts all components by a constant factor on average, regardless of id order.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, edge_count = scratch.keep_measured(_to_undirected(edges), F.count("*"))
        contractions = []
        while edge_count or not contractions:
            leaders = scratch.keep(_choose_leaders(edges, seed=len(contractions)))
            contracted = _to_undirected(_relabel(edges, leaders))
            edges, edge_count = scratch.keep_measured(contracted, F.count("*"))
            contractions.append(leaders)
        labels = contractions.pop()
        for leaders in reversed(contractions):
            final_leaders = labels.toDF("leader", "final")
            labels = join_lookup(leaders, final_leaders, ["leader"]).select(
                "node", F.coalesce("final", "leader").alias("leader")
            )
        labels = materialize(labels)
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return join_inner(labels, component_ids, ["leader"]).select("node", "component")


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("source", "target"), F.greatest("source", "target")]
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    return non_loop_edges.select(endpoints).toDF("source", "target").distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"), F.col(endpoint).alias("id")
        )

    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(rank_by_hash("source"), rank_by_hash("target")).alias("candidate"),
    )
    return candidates.groupBy("node").agg(F.min("candidate")["id"].alias("leader"))


def _relabel(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("source", "target"):
        joined = join_skewed(
            relabelled, leaders.toDF(endpoint, "leader"), [endpoint], "inner", edges
        )
        relabelled = joined.withColumn(endpoint, F.col("leader")).drop("leader")
    return relabelled


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``distance`` from each ``source`` to every other reachable ``target``.

    The result has one row per node and ancestor, so use this for hierarchies of modest depth. Each
    iteration extends the longest known paths by all known paths, doubling the distance covered.
    """
    endpoints_differ = F.col("source") != F.col("target")
    with Scratch(edges.sparkSession) as scratch:
        max_distance = 1
        paths, frontier_size = scratch.keep_measured(
            _to_unit_paths(edges), F.count("*")
        )
        while frontier_size:
            frontier = paths.filter(F.col("distance") == max_distance)
            extended = _extend_paths(frontier, paths).filter(endpoints_differ)
            max_distance *= 2
            paths, frontier_size = scratch.keep_measured(
                _keep_shortest_paths(paths.unionByName(extended)),
                F.count_if(F.col("distance") == max_distance),
            )
        return materialize(paths)


def nearest_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its nearest ``root``, ``distance`` and reachable ``roots`` count.

    A root has no edge to another node and reaches itself. Ties go to the smallest root id. A node
    whose paths all end in cycles gets 0 roots and a null root and distance.

    Nodes with a single parent inherit the result of their nearest junction (a root or a node with
    multiple parents). Root sets are therefore computed only for junctions, not their descendants.
    """
    with Scratch(edges.sparkSession) as scratch:
        unit_paths = scratch.keep(_to_unit_paths(edges))
        endpoints = F.array(
            F.struct(F.col("source").alias("node"), F.lit(1).alias("ways_up")),
            F.struct(F.col("target").alias("node"), F.lit(0).alias("ways_up")),
        )
        nodes = scratch.keep(
            unit_paths.select(F.inline(endpoints))
            .groupBy("node")
            .agg(F.sum("ways_up").alias("ways_up"))
        )
        out_degree = F.col("ways_up")
        unit_paths = join_inner(unit_paths, nodes.toDF("source", "ways_up"), ["source"])

        to_junction = _find_paths_to_sinks(
            scratch, unit_paths.filter(out_degree == 1), nodes.filter(out_degree != 1)
        )
        between_junctions = _extend_paths(
            unit_paths.filter(out_degree > 1), to_junction
        )
        to_root = _find_paths_to_sinks(
            scratch, between_junctions, nodes.filter(out_degree == 0)
        )

        junctions = to_root.groupBy("source").agg(
            F.count("*").alias("roots"),
            F.min(F.struct("distance", "target")).alias("nearest"),
        )
        node_roots = join_inner(
            to_junction, junctions.toDF("target", "roots", "nearest"), ["target"]
        )
        return materialize(
            nodes.join(
                node_roots.withColumnRenamed("source", "node"), "node", "left"
            ).select(
                "node",
                F.col("nearest.target").alias("root"),
                (F.col("distance") + F.col("nearest.distance")).alias("distance"),
                F.coalesce("roots", F.lit(0)).alias("roots"),
            )
        )


def _find_paths_to_sinks(
    scratch: Scratch, edges: DataFrame, sinks: DataFrame
) -> DataFrame:
    """Find the shortest paths along ``edges`` to each sink (a node with no outgoing edges).

    Uses pointer jumping: each iteration extends every path by the paths from its target. Paths into
    cycles never complete, so iteration stops once no new or shorter path reaches a sink.
    """
    reached_sink = F.col("arrived")
    initial_paths = edges.select(
        "source", "target", "distance", F.lit(False).alias("arrived")
    )
    sink_loops = sinks.select("node", "node", F.lit(0).cast("bigint"), F.lit(True))
    paths, should_continue = scratch.keep_measured(
        initial_paths.union(sink_loops), F.bool_or(~reached_sink)
    )
    while should_continue:
        completed = paths.filter(reached_sink).withColumn("fresh", F.lit(False))
        extended = _extend_paths(paths.filter(~reached_sink), paths).withColumn(
            "fresh", reached_sink
        )
        shortest = F.min(F.struct("distance", "fresh")).alias("best")
        merged = (
            completed.unionByName(extended)
            .groupBy("source", "target", "arrived")
            .agg(shortest)
        )
        paths, should_continue = scratch.keep_measured(
            merged.select("source", "target", "best.distance", "arrived", "best.fresh"),
            F.bool_or("fresh") & F.bool_or(~reached_sink),
        )
        paths = paths.drop("fresh")
    return paths.filter(reached_sink).drop("arrived")


def _to_unit_paths(edges: DataFrame) -> DataFrame:
    non_loop_edges = (
        edges.filter(F.col("source") != F.col("target"))
        .select("source", "target")
        .distinct()
    )
    return non_loop_edges.withColumn("distance", F.lit(1).cast("bigint"))


def _extend_paths(paths: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each path by every suffix starting at its target, keeping the suffix's columns."""
    prefixes = paths.select(
        "source", F.col("target").alias("via"), F.col("distance").alias("so_far")
    )
    joined = join_inner(prefixes, suffixes.withColumnRenamed("source", "via"), ["via"])
    return joined.withColumn("distance", F.col("so_far") + F.col("distance")).select(
        suffixes.columns
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.min("distance").alias("distance"))
