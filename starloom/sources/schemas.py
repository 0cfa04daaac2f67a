"""The declared schemas of the source tables."""

from pyspark.sql.types import StructType

from starloom.errors import SchemaMismatch

# Daily full snapshots, one table per entity type. The first column is the business key. All of
# these columns are strings, and every table ends with the business date and the load timestamp.
SNAPSHOT_COLUMNS = {
    "ou": ("ou_id", "ou_code", "org_code", "src_stm_id"),
    "ccy": ("ccy_id", "ccy_code", "src_stm_id"),
    "pd": ("pd_id", "unq_id_in_src_stm", "src_stm_id"),
    "ri": ("ri_id", "unq_id_in_src_stm"),
    "ip": ("ip_id", "ip_nm"),
    "cst": (
        "cst_id",
        "unq_id_in_src_stm",
        "cst_tp_id",
        "cst_tp",
        "cst_lcs_tp_id",
        "eff_cst_dt",
        "end_cst_dt",
    ),
    "ar": ("ar_id", "unq_id_in_src_stm"),
}

_SNAPSHOT_METADATA_SCHEMA = "snap_dt date, ld_ts timestamp_ntz"
_LINK_SCHEMA = "rltnp_tp_id string, eff_dt date, end_dt date, ld_ts timestamp_ntz"

SOURCE_SCHEMAS = {
    **{
        name: ", ".join(
            [*(f"{column} string" for column in columns), _SNAPSHOT_METADATA_SCHEMA]
        )
        for name, columns in SNAPSHOT_COLUMNS.items()
    },
    "ar_tvr_smy": (
        "ar_id string, sub_ac_id bigint, ccy_id string, "
        f"cls_bal_fcy decimal(18,2), cls_bal_lcy decimal(18,2), {_SNAPSHOT_METADATA_SCHEMA}"
    ),
    "ac_ar_dim": "ac_ar_dim_id bigint, ac_nbr string, eff_dt date, end_dt date",
    "ipx_rltnp": f"sbj_ip_id string, obj_ip_id string, {_LINK_SCHEMA}",
    "arx_rltnp": f"ar_id string, obj_id string, {_LINK_SCHEMA}",
    "run_status": (
        "seq bigint, batch_id bigint, job_nm string, run_id string, etl_dt date, obs_tp string, "
        "start_ts timestamp_ntz, seen_ts timestamp_ntz, status string"
    ),
}


def check_schema(name: str, actual_schema: StructType, expected_ddl: str) -> None:
    """Raise ``SchemaMismatch`` if a declared column is missing or has the wrong type.

    Columns are matched by name, ignoring case and order. Extra columns are allowed.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in StructType.fromDDL(expected_ddl):
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name.lower())
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected:
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}")
