SELECT 'cst' AS table_nm, snap_dt, ld_ts, cst_id AS id,
    [unq_id_in_src_stm, cst_tp_id, cst_tp, cst_lcs_tp_id, eff_cst_dt, end_cst_dt] AS content
FROM cst
UNION ALL SELECT 'ou', snap_dt, ld_ts, ou_id, [ou_code, org_code, src_stm_id] FROM ou
UNION ALL SELECT 'ccy', snap_dt, ld_ts, ccy_id, [ccy_code, src_stm_id] FROM ccy
UNION ALL SELECT 'pd', snap_dt, ld_ts, pd_id, [unq_id_in_src_stm, src_stm_id] FROM pd
UNION ALL SELECT 'ri', snap_dt, ld_ts, ri_id, [unq_id_in_src_stm] FROM ri
UNION ALL SELECT 'ip', snap_dt, ld_ts, ip_id, [ip_nm] FROM ip
UNION ALL SELECT 'ar', snap_dt, ld_ts, ar_id, [unq_id_in_src_stm] FROM ar
