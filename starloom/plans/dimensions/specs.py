"""Declarative specs for the warehouse dimensions, which all share a single loader."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END_DATE, parse_date
from starloom.functions.link_types import LinkType
from starloom.operators.scd2 import scd2_delta, scd2_track_validity
from starloom.operators.skew import join_small, estimate_row_bytes
from starloom.operators.snapshots import (
    project_rename,
    deduplicate_and_flag_conflicts,
    deduplicate_snapshot_tables,
)
from starloom.operators.validity import filter_relation_type, is_valid_on
from starloom.plans.accounts import get_party_links
from starloom.scratch import compute_aggregate
from starloom.sources.catalog import Sources
from starloom.sources.schemas import SNAPSHOT_COLUMNS

# Rejection reasons for source rows.
NULL_KEY = "null_key"
CONFLICTING_ROWS = "conflicting_rows"
CONFLICTING_NAMES = "conflicting_names"
CONFLICTING_UNITS = "conflicting_units"

# Tracked columns read directly from the customer table, followed by the full set of tracked columns.
CUSTOMER_PROFILE_COLUMNS = {
    "cst_code": "unq_id_in_src_stm",
    "cst_tp": "cst_tp_id",
    "cst_lc_st_tp": "cst_lcs_tp_id",
}
CUSTOMER_ATTRIBUTES = ("cst_code", "cst_nm", "cst_tp", "cst_lc_st_tp", "prim_ou_code")

KeyFilter = Callable[[DataFrame], DataFrame]


def _keep_all_keys(rows: DataFrame) -> DataFrame:
    return rows


def filter_valid_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidates that have no rejection reason."""
    return candidates.filter(F.col("reason").isNull()).drop("reason")


@dataclass(frozen=True, eq=False)
class Dimension:
    """An SCD2 dimension loaded from the daily snapshots of ``source``.

    A change in a ``tracked`` column creates a new version. ``untracked`` columns are set when a
    version is created. A ``dated`` dimension creates a version of every key on every load date.

    ``columns`` maps each target column to a source column name or a function that builds a column
    expression. Columns are strings unless overridden in ``types``.
    """

    name: str
    _: KW_ONLY
    source: str
    key: str
    columns: Mapping[str, str | Callable[[], Column]]
    tracked: tuple[str, ...]
    untracked: tuple[str, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    surrogate_key: str | None = None
    dated: bool = False

    @property
    def source_key(self) -> str:
        """The name of the business key column in the source."""
        return SNAPSHOT_COLUMNS[self.source][0]

    @property
    def schema(self) -> str:
        """The schema of the dimension table as a DDL string."""
        surrogate_fields = (
            [f"{self.surrogate_key} bigint"] if self.surrogate_key else []
        )
        names = [self.key, *self.tracked, *self.untracked]
        fields = [f"{name} {self.types.get(name, 'string')}" for name in names]
        return ", ".join([*surrogate_fields, *fields, "eff_dt date", "end_dt date"])

    @property
    def lookups(self) -> Mapping[str, str]:
        """The daily lookup sources, each mapped to the column it populates."""
        return {}

    def missing_lookups(
        self, sources: Sources, dates: Collection[date]
    ) -> dict[date, list[str]]:
        """Map each date to the ``lookups`` that have no extract for it."""
        available_dates = (
            {name: set(sources.dates(name)) for name in self.lookups} if dates else {}
        )
        return {
            day: [name for name in available_dates if day not in available_dates[name]]
            for day in dates
        }

    def candidates(
        self,
        sources: Sources,
        dates: Sequence[date],
        key_filter: KeyFilter = _keep_all_keys,
    ) -> DataFrame:
        """Return one row per key (including null) and date, with a rejection ``reason`` if invalid.

        ``key_filter`` drops the rows of unwanted keys before the shuffle.
        """
        rows = key_filter(self._own_rows(sources, dates))
        deduplicated = deduplicate_and_flag_conflicts(
            rows, [self.key, "snap_dt"], CONFLICTING_ROWS
        )
        return self._with_reason(deduplicated, CONFLICTING_ROWS)

    def keys_touched(self, sources: Sources, condition: Column) -> DataFrame:
        """Return the keys and dates whose candidate depends on a snapshot row matching ``condition``."""
        rows = sources.table(self.source).filter(condition)
        return project_rename(rows, {self.key: self.source_key, "snap_dt": "snap_dt"})

    def delta(self, candidates: DataFrame, baseline: DataFrame | None) -> DataFrame:
        """Return the new versions that the valid candidates create relative to ``baseline``."""
        return self._compare(
            filter_valid_candidates(candidates), baseline, self.key, self.tracked
        )

    def delta_and_refused(
        self, candidates: DataFrame, baseline: DataFrame, day: date
    ) -> DataFrame:
        """Return the ``delta`` and the rejected candidates for one date in a single pass.

        Stored versions have no ``reason``, so a rejected candidate always counts as changed.
        """
        baseline = baseline.withColumn("reason", F.lit(None).cast("string"))
        changed = self._compare(
            candidates, baseline, self.key, [*self.tracked, "reason"], day
        )
        return changed.withColumn("snap_dt", F.lit(day))

    @property
    def _compare(self) -> Callable[..., DataFrame]:
        return scd2_track_validity if self.dated else scd2_delta

    def _own_rows(self, sources: Sources, dates: Sequence[date]) -> DataFrame:
        projection = {
            name: c if isinstance(c, str) else c() for name, c in self.columns.items()
        }
        return self._keyed(
            sources.snapshots(self.source, dates), self.source_key, projection
        )

    def _keyed(
        self, rows: DataFrame, key: str, projection: Mapping[str, str | Column]
    ) -> DataFrame:
        return project_rename(rows, {self.key: key, "snap_dt": "snap_dt", **projection})

    def _with_reason(self, candidates: DataFrame, *flags: str) -> DataFrame:
        null_key_reason = F.when(F.col(self.key).isNull(), NULL_KEY)
        reason = F.coalesce(
            null_key_reason, *(F.when(F.col(flag), flag) for flag in flags)
        )
        return candidates.withColumn("reason", reason).drop(*flags)


@dataclass(frozen=True, eq=False, kw_only=True)
class CustomerDimension(Dimension):
    """A dimension that adds ``cst_nm`` from the customer's party and ``prim_ou_code`` from a unit.

    The unit is linked through the party, so a customer without a party has no unit either.
    """

    unit_link: LinkType
    unit_column: str

    @property
    def lookups(self) -> Mapping[str, str]:
        return {"ip": "cst_nm", "ou": "prim_ou_code"}

    def candidates(
        self,
        sources: Sources,
        dates: Sequence[date],
        key_filter: KeyFilter = _keep_all_keys,
    ) -> DataFrame:
        """Return one row per customer and date, rejected if its rows, names or units conflict.

        The three inputs are deduplicated together without a join, so duplicates cannot fan out.
        """
        join_keys = ["obj_ip_id", "snap_dt"]
        units = sources.snapshots("ou", dates).select(
            "ou_id", "snap_dt", self.unit_column
        )
        links = get_party_links(sources, dates, self.unit_link)
        size_bytes = (
            compute_aggregate(units, F.sum(estimate_row_bytes(*units.columns))) or 0
        )
        units = units.toDF(*join_keys, "unit").distinct()
        linked_units = join_small(links, units, join_keys, "left", size=size_bytes)
        party_units = self._keyed(linked_units, "sbj_ip_id", {"prim_ou_code": "unit"})
        party_names = self._keyed(
            sources.snapshots("ip", dates), "ip_id", {"cst_nm": "ip_nm"}
        )
        tables = {
            CONFLICTING_ROWS: self._own_rows(sources, dates),
            CONFLICTING_NAMES: party_names.dropna(subset=[self.key]),
            CONFLICTING_UNITS: party_units.dropna(subset=[self.key]),
        }
        tables = {flag: key_filter(rows) for flag, rows in tables.items()}
        customer, party, unit = (F.col("least")[flag] for flag in tables)
        conflicts = {
            flag: F.col("least")[flag] != F.col("most")[flag] for flag in tables
        }
        conflicts[CONFLICTING_UNITS] &= party.isNotNull()
        projection = {column: customer[column] for column in self.columns} | {
            "cst_nm": party["cst_nm"],
            "prim_ou_code": F.when(party.isNotNull(), unit["prim_ou_code"]),
        }
        customers = deduplicate_snapshot_tables(tables, self.key).filter(
            customer.isNotNull()
        )
        return self._with_reason(
            self._keyed(customers, self.key, projection | conflicts), *tables
        )

    def keys_touched(self, sources: Sources, condition: Column) -> DataFrame:
        """Return affected keys and dates, including customers whose party or linked unit matches."""
        parties = sources.table("ip").filter(condition).select("ip_id", "snap_dt")
        units = (
            sources.table("ou").filter(condition).select("ou_id", "snap_dt").distinct()
        )
        links = filter_relation_type(sources.table("ipx_rltnp"), self.unit_link)
        linked_units = join_small(
            links, units.toDF("obj_ip_id", "snap_dt"), ["obj_ip_id"], "inner"
        )
        linked_customers = linked_units.filter(is_valid_on(F.col("snap_dt"))).select(
            "sbj_ip_id", "snap_dt"
        )
        return (
            super()
            .keys_touched(sources, condition)
            .union(parties)
            .union(linked_customers)
        )


def define_simple_dimension(
    name: str,
    source: str,
    key: str,
    tracked: Mapping[str, str],
    surrogate_key: str | None = None,
    dated: bool = False,
) -> Dimension:
    """Define a dimension whose columns are all tracked and copied directly from the source."""
    return Dimension(
        name,
        source=source,
        key=key,
        columns=tracked,
        tracked=tuple(tracked),
        surrogate_key=surrogate_key,
        dated=dated,
    )


ORG_UNIT = define_simple_dimension(
    "ou_dim",
    source="ou",
    key="ou_id",
    tracked={"ou_code": "ou_code", "src_stm_id": "src_stm_id"},
    surrogate_key="ou_dim_id",
)
CURRENCY = define_simple_dimension(
    "ccy_dim",
    source="ccy",
    key="ccy_id",
    tracked={"ccy_code": "ccy_code", "src_stm_id": "src_stm_id"},
    surrogate_key="ccy_dim_id",
)
PRODUCT = define_simple_dimension(
    "pd_dim",
    source="pd",
    key="pd_id",
    tracked={"pd_code": "unq_id_in_src_stm", "src_stm_id": "src_stm_id"},
    surrogate_key="pd_dim_id",
)
RESOURCE = define_simple_dimension(
    "rsc_dim",
    source="ri",
    key="rsc_id",
    tracked={"rsc_code": "unq_id_in_src_stm"},
    surrogate_key="rsc_dim_id",
)
CUSTOMER = CustomerDimension(
    "cst_dim",
    source="cst",
    key="cst_id",
    columns={
        **CUSTOMER_PROFILE_COLUMNS,
        "eff_cst_date": lambda: parse_date(F.col("eff_cst_dt")),
        "end_cst_date": lambda: parse_date(F.col("end_cst_dt")),
    },
    unit_link=LinkType.CUSTOMER_UNIT,
    unit_column="ou_code",
    tracked=CUSTOMER_ATTRIBUTES,
    untracked=("eff_cst_date", "end_cst_date"),
    types={"eff_cst_date": "date", "end_cst_date": "date"},
    surrogate_key="cst_dim_id",
)

DATED_CURRENCY = define_simple_dimension(
    "ccy_dim_dated",
    source="ccy",
    key="ccy_id",
    tracked={"ccy_code": "ccy_code", "src_stm_id": "src_stm_id"},
    dated=True,
)
DATED_ORG_UNIT = define_simple_dimension(
    "ou_dim_dated",
    source="ou",
    key="ou_id",
    tracked={"ou_code": "org_code", "src_stm_id": "src_stm_id"},
    dated=True,
)
# Here cst_tp holds the customer's legal form, and prim_ou_code holds the unit's ID, not its code.
DATED_CUSTOMER = CustomerDimension(
    "cst_dim_dated",
    source="cst",
    key="cst_id",
    columns={
        **CUSTOMER_PROFILE_COLUMNS,
        "cst_tp": "cst_tp",
        "eff_cst_dt": "snap_dt",
        "end_cst_dt": lambda: F.lit(OPEN_END_DATE),
    },
    unit_link=LinkType.CUSTOMER_LOCATION,
    unit_column="ou_id",
    tracked=(*CUSTOMER_ATTRIBUTES, "eff_cst_dt", "end_cst_dt"),
    types={"eff_cst_dt": "date", "end_cst_dt": "date"},
    dated=True,
)

PARTY = define_simple_dimension(
    "ip_dim",
    source="ip",
    key="ip_id",
    tracked={"ip_nm": "ip_nm"},
    surrogate_key="ip_dim_id",
)
ACCOUNT_NUMBER = define_simple_dimension(
    "ar_dim", source="ar", key="ar_id", tracked={"ac_nbr": "unq_id_in_src_stm"}
)

# Dimensions loaded by the daily run, keyed by job name.
DIMENSION_JOBS = {
    "dim_org_unit_load": ORG_UNIT,
    "dim_currency_load": CURRENCY,
    "dim_product_load": PRODUCT,
    "dim_resource_load": RESOURCE,
    "dim_customer_load": CUSTOMER,
    "dim_currency_dated_load": DATED_CURRENCY,
    "dim_org_unit_dated_load": DATED_ORG_UNIT,
    "dim_customer_dated_load": DATED_CUSTOMER,
}
