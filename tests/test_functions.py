import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import dates, digests
from starloom.functions.amounts import cast_measure
from starloom.functions.link_types import LinkType
from starloom.functions.names import name_words, typo_keys
from starloom.functions.run_status import has_failed, has_finished, status_code
from tests.awkward import type_id
from tests.support import create_df


def apply_to_values(spark, function, data_type, values):
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(function(F.col("x"))).toArrow()[0].to_pylist()


def assert_maps(spark, function, data_type, expected):
    assert (
        dict(zip(expected, apply_to_values(spark, function, data_type, expected)))
        == expected
    )


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    valid_dates = {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid_dates = [
        *(
            "2021-02-29",
            "0000-01-01",
            "2020-1-01",
            "20200101",
            " 2020-01-01",
            "2020-01-01\n",
        ),
        *("2020-01-01 00:00", "２０２０-01-01", "+2020-01-01", "", None),
    ]
    assert_maps(
        spark, dates.parse_date, "string", valid_dates | dict.fromkeys(invalid_dates)
    )


@pytest.mark.parametrize(
    ("layout", "text"), [("yyyyMMdd", "20220930"), ("dd.MM.yyyy", "30.09.2022")]
)
def test_parse_date_supports_custom_formats(spark, layout, text):
    expected = {text: date(2022, 9, 30), "30x09x2022": None, "2022-09-30": None}
    assert_maps(spark, lambda x: dates.parse_date(x, layout), "string", expected)


def test_parse_date_rejects_format_without_day(spark):
    with pytest.raises(ValueError, match="once each"):
        dates.parse_date(F.lit(""), "yyyy-MM")


def test_date_keys(spark):
    assert_maps(
        spark, dates.date_key, "date", {date(2022, 9, 30): 20220930, date.min: 10101}
    )
    assert dates.date_key_of(date(2022, 9, 30)) == 20220930


def test_next_and_previous_load_dates_skip_weekend(spark):
    friday, monday = calendar = [date(2022, 9, 30), date(2022, 10, 3)]
    expected_next = {friday: monday, monday: None}
    expected_previous = {friday: None, monday: friday}
    assert_maps(
        spark, lambda x: dates.next_load_date(x, calendar), "date", expected_next
    )
    assert_maps(
        spark,
        lambda x: dates.previous_load_date(x, calendar),
        "date",
        expected_previous,
    )


def test_timestamp_functions_ignore_session_time_zone(strained):
    in_dst_gap = datetime(2022, 10, 2, 2, 30, 0, 999_999)
    before_epoch = datetime(1969, 12, 31, 0, 0, 0, 1)
    timestamps = [in_dst_gap, before_epoch, datetime.min, datetime.max]
    formatted = [ts.isoformat(" ", "seconds") for ts in timestamps]
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert (
        apply_to_values(strained, dates.format_timestamp, "timestamp_ntz", timestamps)
        == formatted
    )
    assert (
        apply_to_values(strained, dates.to_micros, "timestamp_ntz", timestamps)
        == micros
    )
    assert apply_to_values(strained, dates.from_micros, "bigint", micros) == timestamps


def test_cast_measure_truncates_toward_zero(spark):
    expected = {
        Decimal("2.70"): 2,
        Decimal("-2.70"): -2,
        Decimal("-0.99"): 0,
        None: None,
    }
    assert_maps(spark, cast_measure, "decimal(18,2)", expected)


def test_row_fingerprint_values_and_known_collisions(spark):
    pairs = [["a*", "b"], ["a", "*b"], [None, "b"], ["$", "b"], ["b", "$"]]
    fingerprints = apply_to_values(
        spark, lambda x: digests.row_fingerprint([x[0], x[1]]), "array<string>", pairs
    )
    hash_inputs = ["a**b", "a**b", "$*b", "$*b", "b*$"]
    assert fingerprints == [
        hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs
    ]


def test_link_type_ids_are_digests_of_their_names(spark):
    ids = spark.range(1).select([link_type.type_id() for link_type in LinkType]).first()
    assert list(ids) == [type_id(link_type) for link_type in LinkType]


def test_statuses_match_exactly(spark):
    codes = {
        **dict.fromkeys(["STARTING", "succeeded", "FAILED ", "", None]),
        "RUNNING": 0,
        **dict.fromkeys(["FAILED", "ERROR", "TIMEOUT"], -1),
        **dict.fromkeys(["STOPPING", "STOPPED", "SUCCEEDED"], 1),
    }
    assert_maps(spark, status_code, "string", codes)
    assert_maps(
        spark, has_finished, "string", {s: code in (-1, 1) for s, code in codes.items()}
    )
    assert_maps(
        spark, has_failed, "string", {s: code == -1 for s, code in codes.items()}
    )


def test_name_words_normalizes_case_accents_punctuation_and_order(spark):
    # The names are synthetic test data.
    names = ["Đặng Thưvi", "thuvi,  DANG.", "Dặng Thưvi"]
    assert (
        apply_to_values(spark, name_words, "string", names) == [["dang", "thuvi"]] * 3
    )


def test_typo_keys_overlap_only_within_one_edit(spark):
    # The names are synthetic test data.
    matching_names = [
        "Kan Morvelt 2",
        "Kan Morvel 2",
        "Kan Morvellt 2",
        "Kan Marvelt 2",
        "Kan Movrelt 2",
    ]
    non_matching_names = [
        "Kan Marvalt 2",
        "Ken Morvelt 2",
        "Kan Morvelt 3",
        "Morvelt 2",
    ]
    keys = apply_to_values(
        spark,
        lambda x: typo_keys(name_words(x)),
        "string",
        [*matching_names, *non_matching_names],
    )
    has_shared_key = [
        bool(set(keys[0]) & set(candidate_keys)) for candidate_keys in keys
    ]
    assert has_shared_key == [True] * len(matching_names) + [False] * len(
        non_matching_names
    )
