SELECT
    strftime(snap_dt, '%Y%m%d')::INT AS rpt_dt_dim_id, ar_id, sub_ac_id, ccy_id,
    trunc(cls_bal_fcy)::BIGINT AS cls_bal_fcy, trunc(cls_bal_lcy)::BIGINT AS cls_bal_lcy
FROM ar_tvr_smy
WHERE snap_dt = DATE '2022-09-30' OR (snap_dt <> DATE '2022-10-03' AND ld_ts::DATE <= snap_dt)
