SELECT ar_id, snap_dt, sub_ac_id, cls_bal_lcy, ac_nbr
FROM ar_tvr_smy JOIN (${accounts_with_one_number}) USING (ar_id, snap_dt)
