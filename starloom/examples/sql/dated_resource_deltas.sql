SELECT rsc_id, rsc_code, snap_dt AS eff_dt, DATE '9999-12-31' AS end_dt, rec_ind
FROM (${flagged_resources})
