"""Test source schema validation and table and column name mappings."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starloom import cli
from starloom.errors import SchemaMismatch
from starloom.plans.dimensions.loader import (
    load_pending_snapshots,
    get_dimension_table,
    load_date,
)
from starloom.plans.dimensions.specs import CUSTOMER, ORG_UNIT, RESOURCE
from starloom.plans.facts.balance import FACT_TABLE_NAME, load_star_schema
from starloom.sources.catalog import ParquetSources
from starloom.sources.current_state import CurrentStateSources, TableMapping
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.sources.warehouse import Warehouse
from starloom.streaming.customers import CUSTOMER_HISTORY, stream_customer_history
from tests.bank import DAYS, FRIDAY, MONDAY, build_bank_tables
from tests.support import (
    create_arrow_table,
    create_df,
    collect_sorted_rows,
    create_sources,
)


def write_multipart_sources(folder: Path, target_table_name: str, transform) -> str:
    """Write each table as two Parquet files, applying ``transform`` to the target's last file."""
    for name, rows in build_bank_tables().items():
        (folder / f"{name}.parquet").mkdir()
        table = create_arrow_table(SOURCE_SCHEMAS[name], rows)
        last_part = transform(table[-1:]) if name == target_table_name else table[-1:]
        pq.write_table(table[:-1], folder / f"{name}.parquet" / "1.parquet")
        pq.write_table(last_part, folder / f"{name}.parquet" / "2.parquet")
    return str(folder)


def test_renamed_column_fails_load_for_affected_date_only(spark, warehouse, tmp_path):
    folder = write_multipart_sources(
        tmp_path, "ou", lambda table: table.rename_columns({"ou_code": "code"})
    )
    loaded_table = load_date(warehouse, ORG_UNIT, ParquetSources(spark, folder), FRIDAY)
    with pytest.raises(
        SchemaMismatch, match="ou: ou_code is missing from a file, 2.parquet"
    ):
        load_date(warehouse, ORG_UNIT, ParquetSources(spark, folder), MONDAY)
    assert get_dimension_table(warehouse, ORG_UNIT) == loaded_table


@pytest.mark.parametrize("column", ["sub_ac_id", "cls_bal_lcy", "snap_dt", "ld_ts"])
def test_detects_column_of_any_type_missing_from_one_file(spark, tmp_path, column):
    folder = write_multipart_sources(
        tmp_path, "ar_tvr_smy", lambda table: table.drop_columns(column)
    )
    with pytest.raises(SchemaMismatch, match=f"{column} is missing"):
        ParquetSources(spark, folder).snapshots("ar_tvr_smy", [MONDAY])


def test_column_type_mismatch_fails_fact_load(spark, warehouse, tmp_path):
    folder = write_multipart_sources(
        tmp_path, "ar", lambda table: table.set_column(0, "ar_id", pa.array([1]))
    )
    with pytest.raises(
        SchemaMismatch, match="ar: its files give a column different types"
    ):
        load_star_schema(warehouse, ParquetSources(spark, folder))
    assert not warehouse.has(FACT_TABLE_NAME)


def test_missing_column_fails_stream(spark, warehouse, tmp_path):
    folder = write_multipart_sources(
        tmp_path, "cst", lambda table: table.drop_columns("cst_id")
    )
    with pytest.raises(SchemaMismatch, match="cst: cst_id is missing"):
        stream_customer_history(spark, folder, warehouse.root)
    assert not warehouse.has(CUSTOMER_HISTORY.name) and not warehouse.has(
        "streamed_cst_days"
    )


def test_mapped_current_state_sources_produce_same_history_as_snapshots(
    spark, warehouse, tmp_path
):
    mapping = {
        "ip": [{"table": "party", "columns": {"ip_nm": "full name"}}],
        "ipx_rltnp": [{"table": "some_links"}, {"table": "other_links"}],
    }
    (tmp_path / "mapping.json").write_text(json.dumps(mapping))
    tables = {
        name: create_arrow_table(SOURCE_SCHEMAS[name], rows)
        for name, rows in build_bank_tables().items()
    }
    for day in DAYS:
        snapshots = {
            name: tables[name].filter(pc.field("snap_dt") == day)
            for name in ("cst", "ou", "ip")
        }
        current_state = {
            name: table.drop_columns(["snap_dt", "ld_ts"])
            for name, table in snapshots.items()
        }
        current_state["party"] = current_state.pop("ip").rename_columns(
            ["IP_ID", "Full Name"]
        )
        current_state |= {
            "some_links": tables["ipx_rltnp"][:1],
            "other_links": tables["ipx_rltnp"][1:],
        }
        for name, table in current_state.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
        path_args = ["--sources", str(tmp_path), "--warehouse", warehouse.root]
        options = ["--mapping", str(tmp_path / "mapping.json"), "--date", str(day)]
        assert (
            cli.main(["daily", "dim_customer_load", *path_args, *options])
            == cli.EXIT_OK
        )
    expected_df = load_pending_snapshots(
        Warehouse(spark), CUSTOMER, create_sources(spark, **build_bank_tables())
    ).read()
    columns = expected_df.drop("cst_dim_id").columns
    assert collect_sorted_rows(
        warehouse.read("cst_dim"), *columns
    ) == collect_sorted_rows(expected_df, *columns)


@pytest.mark.parametrize(
    "origin", [TableMapping("elsewhere"), TableMapping("items", {"ri_id": "number"})]
)
def test_current_state_sources_reject_missing_mapped_table_or_column(
    spark, warehouse, origin
):
    items_df = create_df(
        spark, "ri_id string, unq_id_in_src_stm string", [("desk", "D")]
    )
    sources = CurrentStateSources({"items": items_df}, FRIDAY, {"ri": [origin]})
    with pytest.raises(SchemaMismatch, match="is missing"):
        load_date(warehouse, RESOURCE, sources, FRIDAY)
    assert not warehouse.has(RESOURCE.name)
