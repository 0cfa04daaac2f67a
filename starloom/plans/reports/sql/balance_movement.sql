WITH calendar AS (
    SELECT snap_dt, lag(snap_dt) OVER (ORDER BY snap_dt) AS prev_dt FROM ar_tvr_smy GROUP BY snap_dt
),
positions AS (
    SELECT snap_dt, ar_id, ccy_id, coalesce(sum(cls_bal_lcy), 0) AS amount
    FROM ar_tvr_smy WHERE ar_id IS NOT NULL AND ccy_id IS NOT NULL GROUP BY ALL
),
later AS (
    SELECT snap_dt, ar_id, ccy_id, amount AS ending
    FROM positions JOIN calendar USING (snap_dt) WHERE prev_dt IS NOT NULL
),
earlier AS (
    SELECT c.snap_dt, ar_id, ccy_id, amount AS starting
    FROM positions p JOIN calendar c ON c.prev_dt = p.snap_dt
)
SELECT
    snap_dt, ccy_id,
    coalesce(sum(starting), 0)::DECIMAL(38, 2) AS opening_lcy,
    count(*) FILTER (starting IS NULL) AS opened,
    coalesce(sum(ending) FILTER (starting IS NULL), 0)::DECIMAL(38, 2) AS opened_lcy,
    count(*) FILTER (ending IS NULL) AS closed,
    coalesce(sum(starting) FILTER (ending IS NULL), 0)::DECIMAL(38, 2) AS closed_lcy,
    sum(greatest(ending - starting, 0))::DECIMAL(38, 2) AS increase_lcy,
    sum(greatest(starting - ending, 0))::DECIMAL(38, 2) AS decrease_lcy,
    coalesce(sum(ending), 0)::DECIMAL(38, 2) AS closing_lcy
FROM later FULL JOIN earlier USING (snap_dt, ar_id, ccy_id)
GROUP BY ALL
