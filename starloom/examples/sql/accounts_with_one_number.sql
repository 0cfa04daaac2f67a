SELECT ar_id, snap_dt, min(unq_id_in_src_stm) AS ac_nbr
FROM ar WHERE ar_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT [unq_id_in_src_stm]) = 1
