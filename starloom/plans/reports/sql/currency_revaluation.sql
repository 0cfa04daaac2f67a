WITH positions AS (
    SELECT ccy_id, snap_dt,
        sum(cls_bal_fcy) AS position_fcy,
        sum(cls_bal_lcy) AS position_lcy,
        sum(abs(cls_bal_lcy))::DOUBLE / nullif(sum(abs(cls_bal_fcy)), 0)::DOUBLE AS rate
    FROM ar_tvr_smy
    WHERE ccy_id IS NOT NULL AND cls_bal_fcy IS NOT NULL AND cls_bal_lcy IS NOT NULL
    GROUP BY ALL
)
SELECT
    ccy_id, snap_dt, lag(snap_dt) OVER timeline AS prev_dt, position_fcy, position_lcy, rate,
    (lag(position_fcy) OVER timeline)::DOUBLE * (rate - lag(rate) OVER timeline) AS rate_effect,
    (position_fcy - lag(position_fcy) OVER timeline)::DOUBLE * rate AS volume_effect
FROM positions
WINDOW timeline AS (PARTITION BY ccy_id ORDER BY snap_dt)
