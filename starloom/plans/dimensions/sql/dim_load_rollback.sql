WITH assessed AS (
    SELECT *,
        coalesce(
            eff_dt <= DATE '2022-09-30' AND end_dt > DATE '2022-09-30'
                AND end_dt < DATE '9999-12-31',
            false
        ) AS reopened
    FROM ac_ar_dim
    WHERE eff_dt IS NULL OR eff_dt <= DATE '2022-09-30'
)
SELECT
    ac_ar_dim_id, ac_nbr, eff_dt,
    CASE WHEN reopened THEN DATE '9999-12-31' ELSE end_dt END AS end_dt,
    reopened
FROM assessed
