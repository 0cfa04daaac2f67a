"""Organisation hierarchy, ownership chains and connected customer groups as of a given date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.amounts import sum_amounts, total_debts, total_deposits
from starloom.functions.dates import DEFAULT_LOAD_DATE
from starloom.functions.link_types import LinkType
from starloom.operators.graph import connected_components, nearest_roots, shortest_paths
from starloom.operators.joins import join_inner
from starloom.operators.skew import join_skewed, join_small
from starloom.operators.validity import filter_as_of, filter_relation_type
from starloom.plans.accounts import (
    ACCOUNT_DATE_KEY,
    aggregate_account_balances,
    get_links_for_role,
    get_primary_links,
)
from starloom.scratch import materialize
from starloom.sources.catalog import ParquetSources, Sources


def get_party_edges(sources: Sources, day: date, *link_types: LinkType) -> DataFrame:
    """Return the party links of the given types that are valid on ``day`` and have both endpoints."""
    links = filter_as_of(
        filter_relation_type(sources.table("ipx_rltnp"), *link_types), day
    )
    return links.select("sbj_ip_id", "obj_ip_id").toDF("source", "target").dropna()


def unit_hierarchy_rollup(
    spark: SparkSession, source_dir: str, day: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Roll up the balances booked at each unit and all its descendants on ``day``.

    Balances are pre-aggregated per unit before the join to the hierarchy. Each unit is counted once
    per subtree, even if the hierarchy contains multiple parents or cycles.
    """
    sources = ParquetSources(spark, source_dir)
    units = sources.table("ou").select("ou_id").dropna().distinct()
    edges = get_party_edges(sources, day, LinkType.PARENT)
    for endpoint in ("source", "target"):
        edges = join_small(edges, units.toDF(endpoint), [endpoint], "left_semi")
    self_paths = units.select("ou_id", "ou_id", F.lit(0)).toDF(
        "source", "target", "distance"
    )
    unit_balances = (
        aggregate_account_balances(sources.snapshots("ar_tvr_smy", [day]))
        .join(get_primary_links(sources, [day], "ou_id"), ACCOUNT_DATE_KEY)
        .groupBy(F.col("ou_id").alias("source"))
        .agg(sum_amounts("balance_lcy").alias("amount"))
    )
    return (
        shortest_paths(edges)
        .unionByName(self_paths)
        .join(unit_balances, "source", "left")
        .groupBy(F.col("target").alias("ou_id"))
        .agg(
            F.count("*").alias("subtree_units"),
            F.max("distance").cast("int").alias("height"),
            sum_amounts(F.when(F.col("distance") == 0, F.col("amount"))).alias(
                "own_lcy"
            ),
            sum_amounts("amount").alias("subtree_lcy"),
        )
    )


def party_ultimate_parent(
    spark: SparkSession, source_dir: str, day: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Find the nearest ultimate parent of each company and unit; none if its owners form a cycle."""
    edges = get_party_edges(ParquetSources(spark, source_dir), day, LinkType.PARENT)
    return nearest_roots(edges).select(
        F.col("node").alias("ip_id"),
        F.col("root").alias("root_id"),
        F.col("distance").cast("int").alias("depth"),
        "roots",
    )


def connected_customer_exposure(
    spark: SparkSession, source_dir: str, day: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Group customers connected by accounts, ownership or relationship, and total each group.

    Each account holder is linked to the account's minimum holder id rather than to every other
    holder, which gives the same connected components with one edge per holder. The account balance
    is attributed to that same holder, so it is counted once.
    """
    sources = ParquetSources(spark, source_dir)
    customers = materialize(
        sources.snapshots("cst", [day]).select("cst_id").dropna().distinct()
    )
    holders = get_links_for_role(sources, [day], "cst_id")
    holdings = materialize(
        join_skewed(
            holders.distinct(), customers, ["cst_id"], "left_semi", measured_on=holders
        )
    )
    accounts = holdings.groupBy(*ACCOUNT_DATE_KEY).agg(
        F.min("cst_id").alias("first_holder")
    )

    party_edges = links = get_party_edges(
        sources, day, LinkType.PARENT, LinkType.RELATED
    )
    for endpoint in ("source", "target"):
        party_edges = join_skewed(
            party_edges,
            customers.toDF(endpoint),
            [endpoint],
            "left_semi",
            measured_on=links,
        )
    holder_edges = join_inner(holdings, accounts, ACCOUNT_DATE_KEY).select(
        "cst_id", "first_holder"
    )
    components = connected_components(
        party_edges.unionByName(holder_edges.toDF("source", "target"))
    )
    members = materialize(
        customers.join(components.toDF("cst_id", "component"), "cst_id", "left").select(
            "cst_id", F.coalesce("component", "cst_id").alias("group_id")
        )
    )

    balance = F.col("balance_lcy")
    holder_totals = (
        accounts.join(
            aggregate_account_balances(sources.snapshots("ar_tvr_smy", [day])),
            ACCOUNT_DATE_KEY,
            "left",
        )
        .groupBy(F.col("first_holder").alias("cst_id"))
        .agg(
            F.count("*").alias("accounts"),
            total_deposits(balance).alias("deposits"),
            total_debts(balance).alias("debts"),
        )
    )
    group_totals = (
        members.join(holder_totals, "cst_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            F.coalesce(F.sum("accounts"), F.lit(0)).alias("group_accounts"),
            sum_amounts("deposits").alias("group_deposit_lcy"),
            sum_amounts("debts").alias("group_debt_lcy"),
        )
    )
    return join_inner(members, group_totals, ["group_id"]).select(
        "cst_id", *group_totals.columns
    )
