"""Registry of all jobs that read from a directory of source tables, keyed by job name."""

from starloom.plans.audits.integrity import (
    account_dim_integrity,
    balance_rate_audit,
    link_type_validity_counts,
    reference_orphan_audit,
)
from starloom.plans.audits.rejects import dim_reject_report
from starloom.plans.audits.snapshots import (
    customer_fingerprints,
    customer_lifetime_dates,
    shared_code_audit,
    snapshot_churn,
    source_key_gate,
)
from starloom.plans.daily_run import warehouse_daily_run
from starloom.plans.dimensions.account_versions import (
    account_dim_close_versions,
    account_dim_key_assignment,
    account_version_as_of,
)
from starloom.plans.dimensions.comparison import dim_history_reconcile
from starloom.plans.dimensions.erasure import customer_erasure
from starloom.plans.dimensions.histories import (
    customer_change_log,
    customer_delta_staging,
    dim_close_vanished,
    dim_intraday_versions,
)
from starloom.plans.dimensions.loads import (
    dim_currency_dated_load,
    dim_currency_load,
    dim_customer_dated_load,
    dim_customer_load,
    dim_org_unit_dated_load,
    dim_org_unit_load,
    dim_product_load,
    dim_resource_load,
)
from starloom.plans.dimensions.maintenance import (
    dim_dated_compaction,
    dim_tracked_column_added,
    dim_untracked_overwrite,
)
from starloom.plans.dimensions.recovery import (
    dim_concurrent_loads,
    dim_late_rows_repair,
    dim_load_restart,
    dim_load_rollback,
)
from starloom.plans.facts.balance import fact_account_grain, fact_balance_load
from starloom.plans.facts.corrections import (
    backdated_link_impact,
    balance_correction_merge,
    fact_missing_key_repair,
    fact_report_date_reload,
)
from starloom.plans.facts.reconciliation import (
    fact_control_totals,
    fact_stale_key_audit,
)
from starloom.plans.links.duplicates import duplicate_party_match
from starloom.plans.links.networks import (
    connected_customer_exposure,
    party_ultimate_parent,
    unit_hierarchy_rollup,
)
from starloom.plans.links.timelines import account_link_timeline, link_period_merge
from starloom.plans.models.dormancy import customer_dormancy_model
from starloom.plans.models.run_times import run_duration_model
from starloom.plans.models.segments import customer_segments
from starloom.plans.reports.balances import (
    balance_as_was_as_is,
    balance_cube,
    balance_month_summary,
    balance_movement,
    currency_revaluation,
    idle_balance_streaks,
)
from starloom.plans.reports.customers import (
    customer_holdings,
    customer_status_transitions,
    product_pair_holdings,
    top_customers_per_unit,
)
from starloom.plans.reports.mart import star_balance_mart
from starloom.plans.reports.sketches import (
    approx_balance_quantiles,
    approx_customers_per_product,
    approx_hot_join_keys,
)
from starloom.plans.retention import warehouse_retention_archive
from starloom.plans.runlog.log import (
    runlog_batch_done,
    runlog_launch_append,
    runlog_status_classify,
    runlog_status_upsert,
)
from starloom.plans.runlog.reports import (
    fact_run_order_audit,
    job_failure_streaks,
    run_duration_report,
    run_peak_concurrency,
)
from starloom.plans.transfers.database import (
    database_dimension_merge,
    database_open_versions,
    database_table_extract,
)
from starloom.plans.transfers.files import sql_job_over_views, staging_file_bulk_load
from starloom.streaming.balances import stream_balance_fact, stream_corrected_totals
from starloom.streaming.customers import stream_customer_history
from starloom.streaming.runs import (
    stream_batch_completion,
    stream_run_deadlines,
    stream_runlog_upsert,
    stream_status_windows,
)

_JOBS = (
    dim_org_unit_load,
    dim_currency_load,
    dim_product_load,
    dim_resource_load,
    dim_customer_load,
    dim_currency_dated_load,
    dim_org_unit_dated_load,
    dim_customer_dated_load,
    dim_late_rows_repair,
    dim_load_rollback,
    dim_load_restart,
    dim_concurrent_loads,
    dim_untracked_overwrite,
    dim_dated_compaction,
    dim_tracked_column_added,
    dim_close_vanished,
    dim_intraday_versions,
    customer_change_log,
    customer_delta_staging,
    account_dim_close_versions,
    account_dim_key_assignment,
    account_version_as_of,
    fact_balance_load,
    fact_account_grain,
    fact_stale_key_audit,
    fact_control_totals,
    backdated_link_impact,
    balance_correction_merge,
    fact_report_date_reload,
    fact_missing_key_repair,
    warehouse_daily_run,
    warehouse_retention_archive,
    customer_erasure,
    dim_history_reconcile,
    star_balance_mart,
    runlog_launch_append,
    runlog_status_upsert,
    runlog_batch_done,
    runlog_status_classify,
    run_duration_report,
    job_failure_streaks,
    run_peak_concurrency,
    fact_run_order_audit,
    database_table_extract,
    database_open_versions,
    database_dimension_merge,
    staging_file_bulk_load,
    sql_job_over_views,
    source_key_gate,
    snapshot_churn,
    shared_code_audit,
    customer_fingerprints,
    customer_lifetime_dates,
    dim_reject_report,
    account_dim_integrity,
    link_type_validity_counts,
    reference_orphan_audit,
    balance_rate_audit,
    link_period_merge,
    account_link_timeline,
    unit_hierarchy_rollup,
    party_ultimate_parent,
    connected_customer_exposure,
    duplicate_party_match,
    balance_cube,
    balance_as_was_as_is,
    balance_month_summary,
    balance_movement,
    currency_revaluation,
    idle_balance_streaks,
    customer_holdings,
    top_customers_per_unit,
    customer_status_transitions,
    product_pair_holdings,
    approx_customers_per_product,
    approx_balance_quantiles,
    approx_hot_join_keys,
    customer_dormancy_model,
    customer_segments,
    run_duration_model,
    stream_balance_fact,
    stream_corrected_totals,
    stream_customer_history,
    stream_runlog_upsert,
    stream_batch_completion,
    stream_run_deadlines,
    stream_status_windows,
)

JOBS = {job.__name__: job for job in _JOBS}
