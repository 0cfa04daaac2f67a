"""Reference SQL defining each job's expected output, not optimized for scale.

The queries live in the ``sql`` directory next to each job's code, use the DuckDB dialect and read
source tables by name. ``${name}`` references another query. Tests compare job output against them.
"""

from functools import cache
from pathlib import Path
from string import Template

# Surrogate key columns generated by each job, which its reference query omits.
SURROGATE_KEY_COLUMNS = {
    "dim_org_unit_load": ("ou_dim_id",),
    "dim_currency_load": ("ccy_dim_id",),
    "dim_product_load": ("pd_dim_id",),
    "dim_resource_load": ("rsc_dim_id",),
    "dim_customer_load": ("cst_dim_id",),
    "dim_concurrent_loads": ("cst_dim_id",),
    "dim_intraday_versions": ("ip_dim_id",),
    "dim_late_rows_repair": ("ip_dim_id",),
    "account_dim_key_assignment": ("ac_ar_dim_id",),
    "numbered_resource_versions": ("rsc_dim_id",),
    "fact_balance_load": ("cst_dim_id", "ccy_dim_id", "pd_dim_id", "ou_dim_id"),
}


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def is_defined(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _files()


def get_definition(name: str) -> str:
    """Return the named query with its references expanded."""
    return expand_references(_files()[name].read_text(encoding="utf-8"))


def expand_references(query: str) -> str:
    """Recursively replace each ``${name}`` placeholder in a query with its definition."""
    template = Template(query)
    return template.safe_substitute(
        {name: get_definition(name) for name in template.get_identifiers()}
    )
