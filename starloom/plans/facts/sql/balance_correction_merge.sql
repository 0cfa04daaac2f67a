SELECT sub_ac_id, snap_dt, ar_id, ccy_id, cls_bal_fcy, cls_bal_lcy, ld_ts
FROM ar_tvr_smy
QUALIFY row_number() OVER (
    PARTITION BY sub_ac_id, snap_dt
    ORDER BY ld_ts DESC, cls_bal_lcy DESC NULLS LAST, cls_bal_fcy DESC NULLS LAST,
        ar_id DESC NULLS LAST, ccy_id DESC NULLS LAST
) = 1
