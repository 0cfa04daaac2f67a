WITH jobs AS (
    SELECT
        unnest([
            'dim_org_unit_load',
            'dim_currency_load',
            'dim_product_load',
            'dim_resource_load',
            'dim_customer_load',
            'dim_currency_dated_load',
            'dim_org_unit_dated_load',
            'dim_customer_dated_load',
            'fact_balance_load'
        ]) AS job_nm,
        coalesce(max(snap_dt), DATE '2022-09-30') AS etl_dt
    FROM ar_tvr_smy
),
stored (job_nm, eff_dt, end_dt) AS (
    SELECT 'dim_org_unit_load', eff_dt, end_dt FROM (${dim_org_unit_load})
    UNION ALL
    SELECT 'dim_currency_load', eff_dt, end_dt FROM (${dim_currency_load})
    UNION ALL
    SELECT 'dim_product_load', eff_dt, end_dt FROM (${dim_product_load})
    UNION ALL
    SELECT 'dim_resource_load', eff_dt, end_dt FROM (${dim_resource_load})
    UNION ALL
    SELECT 'dim_customer_load', eff_dt, end_dt FROM (${dim_customer_load})
    UNION ALL
    SELECT 'dim_currency_dated_load', eff_dt, end_dt FROM (${dim_currency_dated_load})
    UNION ALL
    SELECT 'dim_org_unit_dated_load', eff_dt, end_dt FROM (${dim_org_unit_dated_load})
    UNION ALL
    SELECT 'dim_customer_dated_load', eff_dt, end_dt FROM (${dim_customer_dated_load})
    UNION ALL
    SELECT 'fact_balance_load', strptime(rpt_dt_dim_id::VARCHAR, '%Y%m%d')::DATE, NULL
    FROM (${fact_balance_load})
)
SELECT
    job_nm, etl_dt, 1 AS status_code, 'SUCCEEDED' AS status,
    count(*) FILTER (eff_dt = etl_dt) AS rows_added,
    count(*) FILTER (end_dt = etl_dt) AS rows_closed,
    count(*) FILTER (eff_dt <= etl_dt) AS rows_total
FROM jobs LEFT JOIN stored USING (job_nm)
GROUP BY job_nm, etl_dt
