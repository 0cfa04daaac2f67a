SELECT ac_ar_dim_id AS old_id, ac_nbr, eff_dt, end_dt FROM ac_ar_dim
UNION ALL
SELECT NULL, unq_id_in_src_stm, min(snap_dt), DATE '9999-12-31'
FROM ar
WHERE unq_id_in_src_stm IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ac_ar_dim WHERE ac_nbr = unq_id_in_src_stm)
GROUP BY unq_id_in_src_stm
