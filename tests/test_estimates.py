"""Tests for sketch accuracy, model performance on held-out data, and duplicate party detection."""

import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from starloom.definitions import get_definition
from starloom.functions.dates import OPEN_END_DATE
from starloom.functions.link_types import LinkType
from starloom.plans.links.duplicates import find_duplicate_parties
from starloom.plans.models import dormancy, run_times, segments
from starloom.plans.reports import sketches
from starloom.sources.catalog import FrameSources, ParquetSources
from starloom.sources.schemas import SOURCE_SCHEMAS
from tests.awkward import type_id
from tests.support import (
    get_data_folder,
    connect_duckdb,
    get_arrival_time,
    create_df,
    collect_sorted_rows,
    create_sources,
    write_sources,
)

DAY = date(2022, 9, 30)


def run_exact_query(folder, query):
    with connect_duckdb(folder) as connection:
        return connection.sql(query).fetchall()


@pytest.fixture(params=["given", "awkward"])
def folder(request, awkward):
    return get_data_folder("sf0.1") if request.param == "given" else awkward


def test_approx_customer_counts_are_within_tolerance(spark, folder):
    holdings_sql = get_definition("held_products")
    counts_sql = f"SELECT pd_id, snap_dt, count(DISTINCT cst_id) FROM ({holdings_sql})"
    exact_counts = {
        row[:2]: row[2]
        for row in run_exact_query(
            folder, f"{counts_sql} GROUP BY CUBE (pd_id, snap_dt)"
        )
    }
    estimates = collect_sorted_rows(
        sketches.approx_customers_per_product(spark, folder)
    )
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(
        exact_counts, rel=0.03, abs=1
    )


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(0)
    groups = {
        "many": [
            Decimal(int(rng.lognormvariate(9, 3)) - 5000) / 100 for _ in range(150_000)
        ],
        "huge": [Decimal("9999999999999999.97"), Decimal("-9999999999999999.99")],
        "one": [Decimal("0.01")],
    }
    balances = [
        ("a", 1, currency, None, amount, DAY, get_arrival_time(DAY))
        for currency, amounts in {**groups, None: [Decimal(1)]}.items()
        for amount in [*amounts, None]
    ]
    folder = write_sources(tmp_path, {"ar_tvr_smy": balances})
    estimates = collect_sorted_rows(sketches.approx_balance_quantiles(spark, folder))
    assert len(estimates) == len(groups) * len(sketches.PERCENTILES)
    for _, currency, percentile, count, amount in estimates:
        sorted_amounts = sorted(groups[currency])
        ranks = [
            rank for rank, value in enumerate(sorted_amounts, 1) if value == amount
        ]
        assert count == len(sorted_amounts)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 1000 + 1
        )


def test_dormancy_model_meets_auc_and_calibration_on_held_out_data(spark):
    scored_pdf = dormancy.customer_dormancy_model(
        spark, get_data_folder("sf0.1")
    ).toPandas()
    test_pdf = scored_pdf[scored_pdf.is_test]
    positive_scores, negative_scores = (
        test_pdf.score[test_pdf.label == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert scored_pdf.score.between(0, 1).all()
    assert auc >= 0.68
    assert test_pdf.score.mean() == pytest.approx(test_pdf.label.mean(), abs=0.03)


def test_dormancy_scores_have_no_future_data_leakage(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    exclusion_filters = {
        "cst": f"snap_dt > '{DAY}' AND sha256(cst_id) < '4'",
        "ar_tvr_smy": f"snap_dt > '{DAY}'",
    }
    with connect_duckdb(folder) as connection:
        for name in SOURCE_SCHEMAS:
            relation = connection.sql(
                f"FROM {name} WHERE ({exclusion_filters.get(name, 'false')}) IS NOT TRUE"
            )
            pq.write_table(relation.to_arrow_table(), tmp_path / f"{name}.parquet")
    scored_df = dormancy.customer_dormancy_model(spark, folder)
    filtered_scored_df = dormancy.customer_dormancy_model(spark, str(tmp_path))
    scores, filtered_scores = (
        dict(collect_sorted_rows(df, "cst_id", "score"))
        for df in (scored_df, filtered_scored_df)
    )
    assert filtered_scores == pytest.approx(scores, abs=1e-9)
    labels_sql = f"""
        SELECT cst_id, sha256(cst_id) < '4',
            (count(*) FILTER (snap_dt > '{DAY}' AND cst_lcs_tp_id = 'DORMANT') > 0)::INT
        FROM cst WHERE cst_id IS NOT NULL GROUP BY cst_id
        HAVING bool_or(snap_dt = '{DAY}' AND cst_lcs_tp_id = 'ACTIVE')
    """
    assert collect_sorted_rows(scored_df.drop("score")) == sorted(
        run_exact_query(folder, labels_sql)
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_form_compact_clusters_and_are_stable_over_time(
    spark, warehouse, scale
):
    folder = get_data_folder(scale)
    segment_rows = collect_sorted_rows(
        segments.customer_segments(spark, folder, warehouse.root)
    )
    positions_sql = f"""
        SELECT cst_id, count(*), sum(greatest(balance, 0)), sum(greatest(-balance, 0))
        FROM ({get_definition("held_accounts")}) WHERE snap_dt = '{DAY}' GROUP BY cst_id
    """
    assert [row[:4] for row in segment_rows] == sorted(
        run_exact_query(folder, positions_sql)
    )

    features = np.log1p(np.array([row[1:4] for row in segment_rows], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in segment_rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.9
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()

    later_positions_df = segments.compute_customer_positions(
        ParquetSources(spark, folder), date(2022, 10, 3)
    )
    later_segments = dict(
        collect_sorted_rows(
            segments.assign_segments(warehouse, later_positions_df), "cst_id", "segment"
        )
    )
    assert np.mean([later_segments.get(row[0]) == row[4] for row in segment_rows]) > 0.8


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_run_duration_model_outperforms_median_baseline(spark, scale):
    runs = f"""
        SELECT job_nm, run_id, start_ts, epoch(end_ts - start_ts)
        FROM ({get_definition("run_outcomes")})
        WHERE outcome = 'SUCCEEDED' AND end_ts >= start_ts
    """
    runs = sorted(run_exact_query(get_data_folder(scale), runs))
    prediction_rows = collect_sorted_rows(
        run_times.run_duration_model(spark, get_data_folder(scale))
    )
    assert [row[:4] for row in prediction_rows] == [
        run for run in runs if run[2] >= datetime(2022, 10, 6)
    ]
    median = np.median([run[3] for run in runs if run[2] < datetime(2022, 10, 6)])
    actual, predicted = np.array([row[3:] for row in prediction_rows]).T
    assert np.abs(actual - predicted).mean() <= 0.45 * np.abs(actual - median).mean()


def test_unseen_job_duration_is_predicted_from_mart_and_target(spark, warehouse):
    marts = {"s": 1, "m": 2, "n": 2, "o": 2, "l": 4}
    targets = {"x": 100.0, "y": 200.0, "z": 900.0}
    job_durations = [
        (f"{m}.{t}", marts[m] * targets[t]) for m in marts for t in targets
    ]
    run_times.train_run_times(
        warehouse,
        create_df(spark, "job_nm string, actual_s double", job_durations[:-1]),
    )
    unseen_df = create_df(spark, "job_nm string", [("l.z",), ("new.z",), ("nameless",)])
    predicted = dict(
        collect_sorted_rows(run_times.predict_run_times(warehouse, unseen_df))
    )
    assert predicted["l.z"] == pytest.approx(3600, rel=0.05)
    assert predicted["new.z"] == pytest.approx(1800, rel=0.05)
    assert 100 < predicted["nameless"] < 3600


def create_party_sources(spark, parties):
    """Create sources from (party ID, name, account, unit, customer code) tuples."""
    tables = defaultdict(list)
    snapshot_fields = (DAY, get_arrival_time(DAY))
    validity_fields = (DAY, OPEN_END_DATE, get_arrival_time(DAY))
    for party, name, account, unit, code in parties:
        tables["ip"].append((party, name, *snapshot_fields))
        tables["cst"].append(
            (party, code, None, None, None, None, None, *snapshot_fields)
        )
        tables["arx_rltnp"].append(
            (account, party, type_id(LinkType.HOLDER), *validity_fields)
        )
        tables["ipx_rltnp"].append(
            (party, unit, type_id(LinkType.CUSTOMER_UNIT), *validity_fields)
        )
    return create_sources(spark, **tables)


def test_party_match_requires_similar_name_and_supporting_evidence(strained):
    # Synthetic parties: ID, name, account, unit and customer code.
    parties = [
        ("a1", "Kan Morvelt", "acc1", "u1", None),
        ("a2", "MORVELTT, Kan", "acc1", "u2", "K7"),
        ("a3", "Kân Morveltt", None, None, "K7"),
        ("spouse", "Lin Morvelt", "acc1", "u1", None),
        ("namesake elsewhere", "Kan Morvelt", "acc9", "u9", None),
        ("near name in unit", "Kan Marvelt", None, "u1", None),
        ("b1", "Sel Torquin", None, "u3", "$"),
        ("b2", "Torquin Sel", None, "u3", "$"),
        *[("c1", "Pelvor Trading", None, None, None)] * 2,
        ("C1 ", "Pelvor Tradng", None, None, None),
        ("no name 1", "$", "acc2", "u1", None),
        ("no name 2", "$", "acc2", "u1", None),
        *((f"m{n:03}", "Many Copies", "pool", "u1", None) for n in range(200)),
    ]
    matches_df = find_duplicate_parties(create_party_sources(strained, parties), DAY)
    assert collect_sorted_rows(
        matches_df, "ip_id", "survivor_id", "evidence", "needs_check", "group_size"
    ) == [
        ("C1 ", "c1", "id", False, 2),
        ("a2", "a1", "account,code", False, 3),
        ("a3", "a1", "code", False, 3),
        ("b2", "b1", "unit", True, 2),
        *((f"m{n:03}", "m000", "account", False, 200) for n in range(1, 200)),
    ]


def test_low_confidence_matches_are_flagged_for_review_and_not_transitive(spark):
    # All parties are synthetic test data.
    parties = [
        *[("a", "Sel Torquin", None, "u", None), ("b", "Sel Torquin", None, "u", None)]
        * 2,
        ("B ", "Sel Torquin", None, None, None),
        ("h1", "Le Thi Hoa", "acc", "u", None),
        ("h2", "Le Thi Hao", "acc", "u", None),
    ]
    matches_df = find_duplicate_parties(create_party_sources(spark, parties), DAY)
    assert collect_sorted_rows(
        matches_df, "ip_id", "survivor_id", "evidence", "needs_check", "group_size"
    ) == [
        ("B ", "b", "id", False, 2),
        ("b", "a", "unit", True, 3),
        ("h2", "h1", "account", True, 2),
    ]


def test_misspelled_duplicates_are_detected_with_high_recall_and_precision(spark):
    folder = get_data_folder("sf0.01")
    rng = random.Random(0)
    holders_sql = f"""
        SELECT ip_id, arg_max(ip_nm, (snap_dt, ip.ld_ts, ip_nm)), min(ar_id)
        FROM ip JOIN arx_rltnp ON obj_id = ip_id AND rltnp_tp_id = '{type_id(LinkType.HOLDER)}'
        WHERE snap_dt <= '{DAY}' AND eff_dt <= '{DAY}' AND end_dt > '{DAY}'
            AND regexp_matches(ip_nm, '[a-z]{{3}}') AND ar_id IS NOT NULL
        GROUP BY ip_id ORDER BY ip_id
    """
    # Each synthetic duplicate shares an existing party's account and drops one letter from its name.
    duplicates = []
    for party, name, account in rng.sample(run_exact_query(folder, holders_sql), 100):
        typo_index = rng.choice(
            [match.start() for match in re.finditer("[a-z]{3}", name)]
        )
        duplicates.append(
            (
                f"~{party}",
                name[:typo_index] + name[typo_index + 1 :],
                account,
                None,
                None,
            )
        )
    base_sources = ParquetSources(spark, folder)
    duplicate_sources = create_party_sources(spark, duplicates)
    sources = FrameSources(
        {
            n: base_sources.table(n).union(duplicate_sources.table(n))
            for n in SOURCE_SCHEMAS
        }
    )
    matches = collect_sorted_rows(
        find_duplicate_parties(sources, DAY), "ip_id", "survivor_id", "needs_check"
    )
    assert sum(party == f"~{survivor}" for party, survivor, _ in matches) >= 95
    is_true_positive = [
        party.strip("~ ").lower() == survivor
        for party, survivor, needs_check in matches
        if not needs_check
    ]
    assert np.mean(is_true_positive) >= 0.95


def test_dormancy_features_use_full_balance_history_by_default(spark):
    days = [date(2019, 1, 1), DAY]
    sources = create_sources(
        spark,
        ar_tvr_smy=[
            ("a", 1, "y", Decimal(d.year), Decimal(1), d, get_arrival_time(d))
            for d in days
        ],
        arx_rltnp=[
            (
                "a",
                "c",
                type_id(LinkType.HOLDER),
                DAY,
                OPEN_END_DATE,
                get_arrival_time(DAY),
            )
        ],
    )
    assert collect_sorted_rows(
        dormancy.compute_account_activity(sources, DAY), "moves"
    ) == [(1,)]
    assert collect_sorted_rows(
        dormancy.compute_account_activity(sources, DAY, timedelta(days=90)), "moves"
    ) == [(0,)]
