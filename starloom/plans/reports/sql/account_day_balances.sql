SELECT ar_id, snap_dt, coalesce(sum(cls_bal_lcy), 0)::DECIMAL(38, 2) AS balance
FROM ar_tvr_smy
GROUP BY ar_id, snap_dt
