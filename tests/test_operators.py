"""Test the operators' large-input code paths against brute-force Python implementations."""

import random
from collections import deque
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.errors import DuplicateKey
from starloom.functions.dates import OPEN_END_DATE
from starloom.operators import graph, validity
from starloom.operators.bitsets import assign_bit_positions, pack_bitsets
from starloom.operators.periods import min_over_time, merge_periods
from starloom.operators.quantiles import exact_median, exact_quantiles
from starloom.operators.running import OrderedGroups, after, before
from starloom.operators.skew import (
    ROWS_PER_SALT_BUCKET_SETTING,
    BroadcastKeyFilter,
    HotKeys,
    join_skewed,
    join_small,
)
from starloom.operators.surrogate_keys import (
    find_free_range_start,
    require_unique,
    assign_surrogate_keys,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

DAY = date(2022, 9, 30)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def test_validity_filters_at_date_boundaries(spark):
    df = create_df(
        spark,
        "name string, eff_dt date, end_dt date",
        [
            ("ends today", day(-5), DAY),
            ("ends tomorrow", day(-5), day(1)),
            ("starts today", DAY, OPEN_END_DATE),
            ("starts tomorrow", day(1), OPEN_END_DATE),
            ("no start", None, OPEN_END_DATE),
            ("no end", day(-5), None),
        ],
    )

    def get_matching_names(filter_fn):
        return [name for (name,) in collect_sorted_rows(filter_fn(df, DAY), "name")]

    assert get_matching_names(validity.filter_open) == ["starts today"]
    assert get_matching_names(validity.filter_as_of) == [
        "ends tomorrow",
        "starts today",
    ]
    assert get_matching_names(validity.filter_between) == [
        "ends today",
        "ends tomorrow",
        "starts today",
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(strained, how):
    keys = [*[1] * 30, *[None] * 12, *[2] * 9, 3, 4]
    left_df = create_df(
        strained, "k int, a int", [(key, n % 7) for n, key in enumerate(keys)]
    )
    right_df = create_df(
        strained, "k bigint, b int", [(1, 1), (1, 1), (1, 2), (3, 3), (None, 4), (5, 5)]
    )
    assert len(HotKeys.find(left_df, ["k"]).slices) == 3
    assert collect_sorted_rows(
        join_skewed(left_df, right_df, ["k"], how)
    ) == collect_sorted_rows(left_df.join(right_df, "k", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_salted_on_both_sides_matches_regular_join(strained, how):
    def create_skewed_df(column, key_counts):
        rows = [(key, n % 4) for key, count in key_counts.items() for n in range(count)]
        return create_df(strained, f"k string, {column} int", rows)

    left_df = create_skewed_df(
        "a", {"left": 20, "right": 2, "both": 9, None: 5, "unmatched": 1, "plain": 1}
    )
    right_df = create_skewed_df(
        "b", {"left": 2, "right": 20, "both": 9, None: 9, "unwanted": 9, "plain": 1}
    )
    left_hot_keys, right_hot_keys = HotKeys.find_each(
        left_df.select("k"), right_df.select("k").dropna()
    )
    assert len(left_hot_keys.slices) == len(right_hot_keys.slices) == 3
    joined_df = left_hot_keys.join_crowded(left_df, right_df, right_hot_keys, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "k", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_SALT_BUCKET_SETTING, 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    left_df = session.range(100_000).withColumn(
        "k", F.greatest(F.col("id") - 60_000, F.lit(0))
    )
    joined_df = join_skewed(left_df, left_df.groupBy("k").count(), ["k"], "left")
    rows_per_partition = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 100_000
    assert max(rows_per_partition) < 25_000


def test_detects_hot_key_in_highly_compressed_file(spark, tmp_path):
    path = str(tmp_path / "one_key")
    spark.range(3_000_000).select(F.lit("pooled").alias("k")).write.parquet(path)
    (num_salt_buckets,) = HotKeys.find(spark.read.parquet(path), ["k"]).slices.values()
    assert num_salt_buckets >= 8


def test_salts_all_hot_keys_given_enough_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_SALT_BUCKET_SETTING, 3)
    session.conf.set("spark.sql.shuffle.partitions", 1000)
    df = session.range(30_000).select((F.col("id") % 3000).alias("k"))
    assert len(HotKeys.find(df, ["k"]).slices) == 3000


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        join_skewed(spark.range(1), spark.range(1), ["id"], "full")


def test_lookup_is_broadcast_only_below_size_threshold(spark, strained):
    for session, expect_broadcast in ((spark, True), (strained, False)):
        joined_df = join_small(session.range(50), session.range(5), ["id"], "left_semi")
        assert ("Broadcast" in get_physical_plan(joined_df)) == expect_broadcast
        assert joined_df.count() == 5


def test_key_filter_applies_only_when_keys_can_be_broadcast(spark, strained):
    rows = [(None,), ("a",), ("a",), ("b",)]
    for session, match_count in ((spark, 3), (strained, 4)):
        df = create_df(session, "k string", rows)
        key_filter = BroadcastKeyFilter.of(
            create_df(session, "k string", rows[:3]), ["k"]
        )
        assert collect_sorted_rows(key_filter.may_match(df)) == rows[:match_count]
        assert collect_sorted_rows(key_filter.cannot_match(df)) == rows[match_count:]


def test_bitsets_use_one_bit_per_distinct_member(strained):
    members = [*(("all", n) for n in range(700)), ("one", 5), ("one", 5)]
    df = create_df(strained, "k string, m int", members)
    bitsets_df = pack_bitsets(df, ["k"], assign_bit_positions(df, "m"))
    cardinalities_df = bitsets_df.groupBy("k").agg(F.sum(F.bit_count("bits")))
    assert collect_sorted_rows(cardinalities_df) == [("all", 700), ("one", 1)]
    assert bitsets_df.count() < 20


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    def create_keyed_df(num_partitions):
        return assign_surrogate_keys(
            spark.range(0, 200_000, 1, num_partitions), "key", ["id"], above=77
        )

    require_unique(create_keyed_df(3), "key")
    assert create_keyed_df(3).agg(F.min("key")).first()[0] > 77
    assert create_keyed_df(3).exceptAll(create_keyed_df(7)).isEmpty()


@pytest.mark.parametrize("keys", [[1, 2, 2], [1, None]])
def test_require_unique_rejects_duplicate_and_null_keys(spark, keys):
    with pytest.raises(DuplicateKey):
        require_unique(create_df(spark, "key bigint", [(key,) for key in keys]), "key")


@pytest.mark.parametrize(
    ("keys", "start"),
    [([], 0), ([-9], 0), ([3, 2**50], 2**50), ([3, 2**63 - 1], 2**48)],
)
def test_new_surrogate_keys_start_in_free_range(spark, keys, start):
    assert (
        find_free_range_start(
            create_df(spark, "key bigint", [(key,) for key in keys]), "key"
        )
        == start
    )


def test_running_aggregates_span_slice_boundaries(strained):
    rng = random.Random(0)
    groups = [*["hot"] * 6, None, None, None, "a", "z"]
    rows = [(rng.choice(groups), n, rng.choice([None, *range(50)])) for n in range(200)]
    ordered_groups = OrderedGroups.of(
        create_df(strained, "g string, n int, v int", rows), ["g"], ["n"]
    )
    value_col = F.col("v")
    result = ordered_groups.running(
        s=before(F.sum, value_col),
        hi=before(F.max, value_col),
        lo=after(F.min, value_col),
    )

    def build_expected_row(group, n, value):
        preceding = [v for g, m, v in rows if g == group and m < n and v is not None]
        following = [v for g, m, v in rows if g == group and m > n and v is not None]
        return (
            group,
            n,
            value,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert (
        ordered_groups.sliced.filter("g = 'hot'").drop("n", "v").distinct().count() > 1
    )
    assert_same_rows(
        collect_sorted_rows(result.rows()), [build_expected_row(*row) for row in rows]
    )


def test_quantiles_are_exact(strained):
    rng = np.random.default_rng(0)
    groups = {
        "one": np.array([4.0]),
        "two": np.array([-1.0, 9.0]),
        "ties": rng.integers(0, 4, 301).astype(float),
        "apart": np.repeat([1.0, 1000.0], 3000),
        "large": rng.lognormal(size=30_000),
    }
    rows = [(name, value) for name, group in groups.items() for value in group]
    df = create_df(
        strained, "g string, x double", [*rows, ("one", None), ("none", None)]
    )
    assert_same_rows(
        collect_sorted_rows(
            exact_quantiles(df, ["g"], "x", {"low": 0.0, "p95": 0.95, "high": 1.0})
        ),
        [
            (name, *np.quantile(group, [0, 0.95, 1]).tolist())
            for name, group in groups.items()
        ],
    )
    assert_same_rows(
        collect_sorted_rows(exact_median(df.repartition(5), ["g"], "x", "median")),
        [(name, float(np.median(group))) for name, group in groups.items()],
    )


@pytest.fixture(scope="module")
def periods():
    rng = random.Random(0)
    starts = [(rng.choice("hhhhhhab"), rng.randrange(900)) for _ in range(150)]
    return [
        (
            key,
            rng.randrange(40),
            day(start),
            day(start + rng.choice([1, 2, 3, 5, 8, 90])),
        )
        for key, start in [*starts, *starts[:9]]
    ]


def find_state_intervals(get_state):
    """Yield (state, start, exclusive end) for each maximal interval with the same non-None state."""
    for state, group in groupby(map(day, range(1000)), get_state):
        days = list(group)
        if state is not None:
            yield state, days[0], days[-1] + timedelta(days=1)


def test_merge_periods_preserves_date_coverage(strained, periods):
    expected = []
    for key in "hab":
        key_periods = [(start, end) for k, _, start, end in periods if k == key]
        for _, start, end in find_state_intervals(
            lambda d: any(s <= d < e for s, e in key_periods) or None
        ):
            expected.append(
                (key, start, end, sum(start <= s < end for s, _ in key_periods))
            )
    df = create_df(strained, "k string, v int, eff_dt date, end_dt date", periods)
    assert_same_rows(collect_sorted_rows(merge_periods(df, ["k"])), expected)


def test_min_over_time_returns_minimum_for_each_day(strained, periods):
    def get_min_as_of(key, as_of_date):
        active_values = [
            v for k, v, start, end in periods if k == key and start <= as_of_date < end
        ]
        return min(active_values, default=None)

    expected = [
        (key, *interval)
        for key in "hab"
        for interval in find_state_intervals(lambda d: get_min_as_of(key, d))
    ]
    df = create_df(strained, "k string, v int, eff_dt date, end_dt date", periods)
    assert_same_rows(collect_sorted_rows(min_over_time(df, "k", ["v"])), expected)


def test_min_over_time_handles_hot_key_without_collecting_dates(spark):
    links = [("k", n, day(n), day(n + 5000)) for n in range(20_000)]
    df = create_df(spark, "k string, v int, eff_dt date, end_dt date", links)
    timeline_df = min_over_time(df, "k", ["v"])
    later_periods = [("k", n, day(n + 4999), day(n + 5000)) for n in range(1, 20_000)]
    assert collect_sorted_rows(timeline_df) == [links[0], *later_periods]
    assert "collect_" not in get_physical_plan(timeline_df)


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(0)
    chain = [(n, n + 1) for n in range(70)]
    cycle_with_tail = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 104)]
    branching_chain = [(n, n + step) for n in range(200, 220) for step in (1, 2)]
    alternate_paths = [
        (300, 0),
        (300, 301),
        (301, 302),
        (301, 303),
        (302, 70),
        (302, 303),
    ]
    random_edges = [
        (rng.randrange(400, 440), rng.randrange(400, 440)) for _ in range(45)
    ]
    return [
        *chain,
        *cycle_with_tail,
        *branching_chain,
        *alternate_paths,
        *random_edges,
        *random_edges[:5],
    ]


def compute_shortest_distances(start, edges):
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for source, target in edges:
            if source == node and target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def get_nodes(edges):
    return {node for edge in edges for node in edge if edge[0] != edge[1]}


def test_connected_components(spark, edges):
    undirected_edges = [*edges, *((target, source) for source, target in edges)]
    expected = [
        (node, min(compute_shortest_distances(node, undirected_edges)))
        for node in get_nodes(edges)
    ]
    result_df = graph.connected_components(
        create_df(spark, "source int, target int", edges)
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_shortest_paths(spark, edges):
    expected = [
        (source, target, distance)
        for source in get_nodes(edges)
        for target, distance in compute_shortest_distances(source, edges).items()
        if distance
    ]
    result_df = graph.shortest_paths(create_df(spark, "source int, target int", edges))
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_nearest_roots(spark, edges):
    non_root_nodes = {source for source, target in edges if source != target}
    expected = []
    for node in get_nodes(edges):
        roots = [
            (d, root)
            for root, d in compute_shortest_distances(node, edges).items()
            if root not in non_root_nodes
        ]
        distance, root = min(roots, default=(None, None))
        expected.append((node, root, distance, len(roots)))
    result_df = graph.nearest_roots(create_df(spark, "source int, target int", edges))
    assert_same_rows(collect_sorted_rows(result_df), expected)
