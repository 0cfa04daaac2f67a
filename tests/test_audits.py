"""Tests for audit schema validation and the detail tables that audits persist."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.errors import SchemaMismatch
from starloom.plans.audits.integrity import reference_orphan_audit
from starloom.plans.audits.snapshots import source_key_gate
from starloom.plans.facts.corrections import backdated_link_impact
from starloom.plans.links.timelines import link_period_merge
from starloom.sources.catalog import ParquetSources
from tests.support import create_arrow_table, collect_sorted_rows, write_sources


def sum_column(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_source_key_gate_rejects_schema_mismatch(spark, tmp_path):
    folder = write_sources(tmp_path, {})
    pq.write_table(
        create_arrow_table("ip_id int, snap_dt date", []), tmp_path / "ip.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="ip: ip_id is int, not string; ip_nm is missing"
    ):
        source_key_gate(spark, folder)


def test_source_key_gate_persists_violations_matching_its_counts(
    spark, awkward, warehouse
):
    audit_df = source_key_gate(spark, awkward, warehouse.root)
    violations_df = warehouse.read("source_offenders")
    conflicts_df = violations_df.filter("reason = 'conflicting_key'").select(
        "table_nm", "snap_dt", "key"
    )
    assert (
        violations_df.filter("reason = 'null_key'").count()
        == sum_column(audit_df, "null_key_rows")
        > 0
    )
    assert (
        violations_df.filter("date(ld_ts) > snap_dt").count()
        == sum_column(audit_df, "late_rows")
        > 0
    )
    assert (
        conflicts_df.distinct().count() == sum_column(audit_df, "conflicting_keys") > 0
    )


def test_orphan_audit_persists_unresolved_ids(spark, awkward, warehouse):
    audit_df = reference_orphan_audit(spark, awkward, warehouse.root)
    unresolved_df = warehouse.read("unresolved_ids")
    assert unresolved_df.count() == sum_column(audit_df, "orphan_ids") > 0
    assert sum_column(unresolved_df, "rows") == sum_column(audit_df, "orphan_rows")


def test_backdated_link_impact_persists_dates_to_reload(spark, awkward, warehouse):
    stale_df = backdated_link_impact(spark, awkward, warehouse.root)
    expected = collect_sorted_rows(stale_df.groupBy("snap_dt").count())
    assert (
        collect_sorted_rows(warehouse.read("report_dates_to_reload")) == expected != []
    )


def test_every_link_is_merged_or_quarantined(spark, awkward, warehouse):
    merged_count = sum_column(
        link_period_merge(spark, awkward, warehouse.root), "source_rows"
    )
    link_count = ParquetSources(spark, awkward).table("arx_rltnp").count()
    assert warehouse.read("arx_rltnp_unusable").count() == link_count - merged_count > 0
