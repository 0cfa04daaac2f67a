SELECT cst_id, snap_dt, concat_ws('*', cst_tp_id, cst_tp, cst_lcs_tp_id) AS profile FROM cst
