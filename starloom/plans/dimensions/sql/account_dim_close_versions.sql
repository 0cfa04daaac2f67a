WITH departed AS (
    SELECT unq_id_in_src_stm FROM ar WHERE snap_dt < DATE '2022-09-30'
    EXCEPT
    SELECT unq_id_in_src_stm FROM ar WHERE snap_dt >= DATE '2022-09-30'
),
assessed AS (
    SELECT *,
        coalesce(
            ac_nbr IN (SELECT * FROM departed) AND DATE '2022-09-30' BETWEEN eff_dt AND end_dt,
            false
        ) AS hit
    FROM ac_ar_dim
)
SELECT
    ac_ar_dim_id, ac_nbr, eff_dt,
    CASE WHEN hit THEN DATE '2022-09-30' ELSE end_dt END AS end_dt,
    hit
FROM assessed
