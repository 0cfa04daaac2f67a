WITH balances AS (
    SELECT snap_dt, ar_id,
        count(*) AS balance_rows, coalesce(sum(cls_bal_lcy), 0)::DECIMAL(38, 2) AS balance_lcy
    FROM ar_tvr_smy GROUP BY ALL
)
SELECT snap_dt, ar_id, count(*) AS late_links, max(ld_ts) AS last_ld_ts, balance_rows, balance_lcy
FROM balances b JOIN arx_rltnp l USING (ar_id)
WHERE l.eff_dt <= b.snap_dt AND b.snap_dt < l.end_dt AND ld_ts::DATE > snap_dt
    AND rltnp_tp_id IN (
        sha256('CL|AR_X_PD_TP|MASTER_PRODUCT'),
        sha256('CL|AR_X_IP_TP|AR_X_CST'),
        sha256('CL|AR_X_IP_TP|AR_X_OU')
    )
GROUP BY ALL
