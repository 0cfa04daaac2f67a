"""Tests for JDBC transfers, delimited files and SQL over temporary views."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from starloom.errors import SchemaMismatch
from starloom.plans.dimensions.loader import load_date
from starloom.plans.dimensions.specs import RESOURCE
from starloom.plans.transfers.files import bulk_load
from starloom.sources.catalog import ExtractedSources
from starloom.sources.database import (
    SETTINGS_PREFIX,
    Database,
    DatabaseSources,
    create_table,
    embedded_database,
    jdbc_scan,
    jdbc_overwrite,
)
from starloom.sources.delimited import read_delimited, write_delimited
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.sources.views import sql_over_views
from tests.support import get_arrival_time, create_df, sort_rows, collect_sorted_rows

FRIDAY = date(2022, 9, 30)
MONDAY = date(2022, 10, 3)
VERSION_SCHEMA = "rsc_id string, rsc_code string, eff_dt date, end_dt date"


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        yield embedded_db


def write_jdbc_table(database, table, schema, rows=(), key=None):
    rows = create_df(database.spark, schema, rows)
    create_table(database, table, rows, {key: 5000} if key else None)
    jdbc_overwrite(database, table, rows)


@pytest.mark.parametrize("ranges", [1, 2, 13])
def test_partitioned_scan_returns_each_row_once(database, ranges):
    numbers = [None, -(2**63), -1, 0, 0, 7, 2**63 - 1]
    strings = ["", " ", "800", "800 ", "FFF", "zebra", "é"]
    timestamp = datetime(2022, 3, 27, 2, 30, 0, 123_456)
    rows = [(n, t, Decimal("-0.10"), timestamp) for n, t in zip(numbers, strings)]
    write_jdbc_table(
        database,
        "t",
        "n bigint, t string, x decimal(18,2), m timestamp_ntz",
        rows,
        key="t",
    )
    for column in ("n", "t"):
        df = jdbc_scan(database, "t", column, ranges)
        assert df.rdd.getNumPartitions() == ranges
        assert collect_sorted_rows(df, "n", "t", "x", "m") == sort_rows(rows)


def test_string_keys_are_partitioned_evenly_regardless_of_prefix(database):
    keys = [(f"O'Neill-{i:04}",) for i in range(399)] + [("\\" + "long" * 1200,)]
    write_jdbc_table(database, "t", "t string", keys, key="t")
    df = jdbc_scan(database, "t", "t", ranges=4)
    assert (
        collect_sorted_rows(df.groupBy(F.spark_partition_id()).count(), "count")
        == [(100,)] * 4
    )


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="not a plain table name"):
        jdbc_scan(database, "t; DROP TABLE t")


def test_overwrite_rewrites_rows_duplicated_by_task_retry(database, monkeypatch):
    write_jdbc_table(database, "t", "n int")
    original_first_row = Database.first_row

    def count_after_duplicate_insert(self, query):
        monkeypatch.undo()
        self.transact("INSERT INTO t SELECT * FROM t")
        return original_first_row(self, query)

    monkeypatch.setattr(Database, "first_row", count_after_duplicate_insert)
    jdbc_overwrite(database, "t", create_df(database.spark, "n int", [(1,), (2,)]))
    assert collect_sorted_rows(jdbc_scan(database, "t")) == [(1,), (2,)]


def test_loads_read_from_configured_database(spark, database, warehouse):
    write_jdbc_table(
        database,
        "src_ri",
        SOURCE_SCHEMAS["ri"],
        [("r", None, FRIDAY, get_arrival_time(FRIDAY))],
        "ri_id",
    )
    write_jdbc_table(database, "src_ip", "ip_id string")
    session = spark.newSession()
    assert Database.from_settings(session) is None
    session.conf.set(f"{SETTINGS_PREFIX}url", database.url)
    # Dummy password for this test.
    session.conf.set(f"{SETTINGS_PREFIX}password", "made-up")
    configured_db = Database.from_settings(session)
    assert "made-up" not in repr(configured_db)
    sources = ExtractedSources(DatabaseSources(configured_db, prefix="src_"))
    assert collect_sorted_rows(
        load_date(warehouse, RESOURCE, sources).read(), "rsc_id"
    ) == [("r",)]
    database.transact("DELETE FROM src_ri")
    assert sources.snapshots("ri", [FRIDAY]).count() == 1
    with pytest.raises(SchemaMismatch, match="ip_nm is missing"):
        sources.table("ip")


def test_delimited_files_round_trip_arbitrary_strings(strained, tmp_path):
    # Generate synthetic strings from characters that commonly break CSV parsers.
    rng, special_chars = random.Random(0), [
        *'",\\\n\r \t#a\x00﻿ \U0001f600',
        "\r\n",
        "é",
    ]
    strings = [None, "", "null", "\\N", '""', "x" * 50_000, *special_chars]
    strings += [
        "".join(rng.choices(special_chars, k=rng.randint(2, 6))) for _ in range(3000)
    ]
    timestamps = [datetime(2022, 10, 2, 2, 30, 0, 1), datetime.min, datetime.max]
    rows = [
        (
            rng.choice(strings),
            text,
            rng.choice([FRIDAY, MONDAY]),
            rng.choice(timestamps),
        )
        for text in strings
    ]
    output_dir = tmp_path / "unload"
    write_delimited(
        create_df(strained, SOURCE_SCHEMAS["ip"], rows), str(output_dir), "snap_dt"
    )
    result_df = read_delimited(strained, str(output_dir), SOURCE_SCHEMAS["ip"])
    assert collect_sorted_rows(result_df) == sort_rows((*row, None) for row in rows)
    assert {path.parent.name[-10:] for path in output_dir.glob("*/*.csv")} == {
        str(FRIDAY),
        str(MONDAY),
    }
    assert (
        next(output_dir.glob("*/*.csv"))
        .read_bytes()
        .startswith(b"IP_ID,IP_NM,SNAP_DT,LD_TS\n")
    )


def write_csv_files(directory, *files):
    directory.mkdir()
    for index, lines in enumerate(files):
        (directory / f"{index}.csv").write_text("\n".join([*lines, ""]))
    return str(directory)


def test_bulk_load_matches_columns_by_name_rejects_bad_rows_and_overwrites_staging(
    warehouse, tmp_path
):
    header = "Snap_Dt,ld_ts,note,IP_ID,ip_nm"
    date_fields = "2022-09-30,2022-09-30 19:00:00"
    bulk_load(
        warehouse,
        "ip",
        write_csv_files(tmp_path / "first", [header, f"{date_fields},,old,"]),
    )
    lines = [
        header,
        f"{date_fields},ignored,p,name",
        f"{date_fields},,  ,blank",
        "yesterday,,,q,bad date",
    ]
    staging, rejects = bulk_load(
        warehouse, "ip", write_csv_files(tmp_path / "second", lines)
    )
    assert collect_sorted_rows(staging.read()) == [
        ("p", "name", FRIDAY, get_arrival_time(FRIDAY))
    ]
    assert collect_sorted_rows(rejects.read(), "ip_id", "reason") == [
        ("  ", "blank_key"),
        ("q", "malformed"),
    ]


def test_bulk_load_fails_on_missing_header_column(warehouse, tmp_path):
    valid_lines = ["IP_ID,IP_NM,SNAP_DT,LD_TS", "p,name,2022-09-30,2022-09-30 19:00:00"]
    invalid_lines = ["IP_ID,SNAP_DT,LD_TS", "q,2022-09-30,2022-09-30 19:00:00"]
    with pytest.raises(SchemaMismatch, match="lacks ip_nm"):
        bulk_load(warehouse, "ip", write_csv_files(tmp_path / "bad", invalid_lines))
    with pytest.raises((SchemaMismatch, Py4JJavaError), match="header"):
        bulk_load(
            warehouse,
            "ip",
            write_csv_files(
                tmp_path / "mixed", valid_lines, invalid_lines, valid_lines
            ),
        )
    with pytest.raises(FileNotFoundError):
        warehouse.open("ip_staging")


def test_sql_parameters_are_bound_as_literals_and_views_do_not_leak(spark):
    tables = {"Things": create_df(spark, "name string", [("a",), ("b' OR '1' = '1",)])}
    query = "SELECT NAME, '{braces}' FROM things WHERE name = :wanted -- one of them"
    for value in ("a", "b' OR '1' = '1"):
        result_df = sql_over_views(spark, tables, query, {"wanted": value})
        assert collect_sorted_rows(result_df) == [(value, "{braces}")]
    assert not spark.catalog.tableExists("things")
