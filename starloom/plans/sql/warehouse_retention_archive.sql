WITH fact AS (
    SELECT *, strptime(rpt_dt_dim_id::VARCHAR, '%Y%m%d')::DATE AS report_dt
    FROM (${fact_balance_load})
),
placed AS (
    SELECT *, report_dt >= DATE '2022-10-05'
        OR report_dt = max(report_dt) OVER (PARTITION BY date_trunc('month', report_dt)) AS live
    FROM fact
),
used AS (
    SELECT DISTINCT * FROM (
        SELECT report_dt,
            unnest(['ou_dim', 'ccy_dim', 'pd_dim', 'cst_dim']) AS table_nm,
            unnest([ou_id, ccy_id, pd_id, cst_id]) AS id
        FROM placed WHERE live
    )
),
everything (job_nm, business_id, row_dt, live) AS (
    SELECT 'fact_balance_load', NULL::VARCHAR, report_dt, live FROM placed
    UNION ALL
    SELECT job_nm, id, eff_dt, end_dt > DATE '2022-10-05' OR EXISTS (
        FROM used u
        WHERE u.table_nm = v.table_nm AND u.id = v.id AND eff_dt <= report_dt AND report_dt < end_dt
    )
    FROM (${fact_dimension_versions}) v
)
SELECT
    job_nm, business_id, row_dt,
    count(*) FILTER (live) AS live_rows,
    count(*) FILTER (NOT live) AS archived_rows
FROM everything
GROUP BY ALL
