WITH accounts AS (SELECT ar_id, snap_dt, min(unq_id_in_src_stm) AS ac_nbr FROM ar GROUP BY ALL),
keyed AS (
    SELECT *,
        (
            SELECT max(ac_ar_dim_id) FROM ac_ar_dim v
            WHERE v.ac_nbr = a.ac_nbr AND eff_dt <= snap_dt AND snap_dt < end_dt
        ) AS valid_key,
        (
            SELECT first(ac_ar_dim_id ORDER BY eff_dt, ac_ar_dim_id DESC) FROM ac_ar_dim v
            WHERE v.ac_nbr = a.ac_nbr AND snap_dt < eff_dt AND eff_dt < end_dt
        ) AS next_key
    FROM accounts a
)
SELECT
    strftime(snap_dt, '%Y%m%d')::INT AS rpt_dt_dim_id, sub_ac_id, ac_nbr,
    coalesce(valid_key, next_key) AS acg_ar_dim_id,
    trunc(cls_bal_lcy)::BIGINT AS cls_bal_lcy,
    valid_key IS NULL AND next_key IS NOT NULL AS repaired
FROM ar_tvr_smy JOIN keyed USING (ar_id, snap_dt)
