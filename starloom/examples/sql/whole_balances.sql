SELECT
    sub_ac_id, snap_dt,
    trunc(cls_bal_lcy)::BIGINT AS whole_lcy,
    (cls_bal_lcy - trunc(cls_bal_lcy))::DECIMAL(3, 2) AS lost_lcy
FROM ar_tvr_smy
