WITH calendar AS (
    SELECT snap_dt, lag(snap_dt) OVER (ORDER BY snap_dt) AS prev_dt FROM ar_tvr_smy GROUP BY snap_dt
),
balances AS (
    SELECT sub_ac_id, snap_dt, first(cls_bal_fcy ORDER BY ld_ts DESC, cls_bal_fcy DESC) AS amount
    FROM ar_tvr_smy WHERE cls_bal_fcy IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, lag(snap_dt) OVER timeline = prev_dt AND lag(amount) OVER timeline = amount AS goes_on
    FROM balances JOIN calendar USING (snap_dt)
    WINDOW timeline AS (PARTITION BY sub_ac_id ORDER BY snap_dt)
),
streaks AS (
    SELECT *,
        max(snap_dt) FILTER (goes_on IS NOT TRUE)
            OVER (PARTITION BY sub_ac_id ORDER BY snap_dt) AS first_dt
    FROM marked
)
SELECT
    sub_ac_id, first_dt, max(snap_dt) AS last_dt, count(*)::INT AS load_dates,
    amount AS cls_bal_fcy,
    max(snap_dt) = (SELECT max(snap_dt) FROM calendar) AS ongoing
FROM streaks
WHERE amount <> 0
GROUP BY sub_ac_id, first_dt, amount
HAVING count(*) >= 5
