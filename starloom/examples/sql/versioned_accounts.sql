SELECT a.ac_nbr, snap_dt, ar_id, ac_ar_dim_id
FROM (${accounts_with_one_number}) a
LEFT JOIN ac_ar_dim v ON v.ac_nbr = a.ac_nbr AND eff_dt <= snap_dt AND snap_dt < end_dt
