SELECT
    strftime(snap_dt, '%Y%m%d')::INT AS rpt_dt_dim_id,
    strftime(ld_ts, '%Y%m%d')::INT AS ld_dt_dim_id,
    count(*) AS balance_rows
FROM ar_tvr_smy
GROUP BY ALL
