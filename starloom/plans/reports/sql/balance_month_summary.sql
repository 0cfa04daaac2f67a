WITH balances AS (
    SELECT sub_ac_id, snap_dt, first(cls_bal_lcy ORDER BY ld_ts DESC, cls_bal_lcy DESC) AS amount
    FROM ar_tvr_smy WHERE cls_bal_lcy IS NOT NULL GROUP BY ALL
),
covered AS (
    SELECT sub_ac_id,
        unnest(generate_series(min(snap_dt), max(snap_dt), INTERVAL 1 DAY))::DATE AS covered_dt
    FROM balances GROUP BY sub_ac_id
)
SELECT
    c.sub_ac_id,
    date_trunc('month', covered_dt)::DATE AS month_start,
    count(*)::INT AS covered_days,
    arg_max(amount, covered_dt) AS closing_lcy,
    min(amount) AS min_lcy,
    max(amount) AS max_lcy,
    sum(amount)::DOUBLE / count(*) AS avg_daily_lcy
FROM covered c ASOF JOIN balances b ON b.sub_ac_id = c.sub_ac_id AND covered_dt >= snap_dt
GROUP BY ALL
