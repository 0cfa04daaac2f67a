SELECT
    ac_ar_dim_id,
    coalesce(ac_nbr, '$') AS ac_nbr,
    coalesce(eff_dt::VARCHAR, '$') AS eff_dt,
    coalesce(end_dt::VARCHAR, '$') AS end_dt
FROM ac_ar_dim
