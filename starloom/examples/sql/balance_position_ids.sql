SELECT sub_ac_id, snap_dt, ar_id || '|' || ccy_id AS position_id FROM ar_tvr_smy
