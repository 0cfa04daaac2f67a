WITH counting AS (
    SELECT * FROM ar_tvr_smy
    QUALIFY row_number() OVER (
        PARTITION BY sub_ac_id, snap_dt
        ORDER BY ld_ts DESC, cls_bal_lcy DESC NULLS LAST, cls_bal_fcy DESC NULLS LAST,
            ccy_id DESC NULLS LAST
    ) = 1
)
SELECT
    snap_dt, ccy_id,
    count(*) AS sub_accounts,
    coalesce(sum(cls_bal_fcy), 0)::DECIMAL(38, 2) AS total_fcy,
    coalesce(sum(cls_bal_lcy), 0)::DECIMAL(38, 2) AS total_lcy
FROM counting
GROUP BY snap_dt, ccy_id
