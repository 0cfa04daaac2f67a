WITH repaired AS (${fact_dimension_versions}),
-- From here on, the snapshot tables hold only the rows that came on time.
ou AS (SELECT * FROM ou WHERE ld_ts::DATE <= snap_dt),
ccy AS (SELECT * FROM ccy WHERE ld_ts::DATE <= snap_dt),
pd AS (SELECT * FROM pd WHERE ld_ts::DATE <= snap_dt),
ip AS (SELECT * FROM ip WHERE ld_ts::DATE <= snap_dt),
cst AS (SELECT * FROM cst WHERE ld_ts::DATE <= snap_dt),
ar AS (SELECT * FROM ar WHERE ld_ts::DATE <= snap_dt),
loaded AS (${fact_dimension_versions}),
used AS (
    SELECT rpt_dt_dim_id, strptime(rpt_dt_dim_id::VARCHAR, '%Y%m%d')::DATE AS report_dt,
        unnest(['ou_dim', 'ccy_dim', 'pd_dim', 'cst_dim']) AS table_nm,
        unnest([ou_id, ccy_id, pd_id, cst_id]) AS id
    FROM (${fact_balance_load})
),
assessed AS (
    SELECT rpt_dt_dim_id, table_nm, id, r.end_dt IS NULL OR r.end_dt <= report_dt AS stale
    FROM used
    JOIN loaded l USING (table_nm, id)
    LEFT JOIN repaired r USING (table_nm, id, eff_dt)
    WHERE l.eff_dt <= report_dt AND report_dt < l.end_dt
)
SELECT
    rpt_dt_dim_id, table_nm,
    count(*) AS keyed_rows,
    count(*) FILTER (stale) AS stale_rows,
    count(DISTINCT id) FILTER (stale) AS stale_keys
FROM assessed
GROUP BY ALL
