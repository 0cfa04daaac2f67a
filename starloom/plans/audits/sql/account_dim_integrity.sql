WITH assessed AS (
    SELECT *,
        CASE
            WHEN ac_nbr IS NULL OR eff_dt IS NULL OR end_dt IS NULL THEN 'incomplete'
            WHEN end_dt < eff_dt THEN 'inverted'
            WHEN end_dt = eff_dt THEN 'empty'
        END AS problem
    FROM ac_ar_dim
),
compared AS (
    SELECT *,
        max(end_dt) OVER (
            PARTITION BY ac_nbr ORDER BY eff_dt, end_dt, ac_ar_dim_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered,
        count(*) OVER (PARTITION BY ac_nbr, end_dt) AS ending_together
    FROM assessed WHERE problem IS NULL
)
SELECT ac_ar_dim_id, problem, ac_nbr, NULL::DATE AS covered_until
FROM assessed WHERE problem IS NOT NULL
UNION ALL
SELECT ac_ar_dim_id, 'overlap', ac_nbr, covered FROM compared WHERE eff_dt < covered
UNION ALL
SELECT ac_ar_dim_id, 'gap', ac_nbr, covered FROM compared WHERE eff_dt > covered
UNION ALL
SELECT ac_ar_dim_id, 'several_open', ac_nbr, NULL
FROM compared WHERE end_dt = DATE '9999-12-31' AND ending_together > 1
