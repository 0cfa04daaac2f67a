WITH balances AS (SELECT *, max(snap_dt) OVER () AS today FROM ar_tvr_smy),
placed AS (
    SELECT snap_dt, cls_bal_lcy AS amount,
        (
            SELECT min(obj_id) FROM arx_rltnp l
            WHERE l.ar_id = b.ar_id AND l.eff_dt <= b.snap_dt AND b.snap_dt < l.end_dt
                AND rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_OU')
        ) AS unit_then,
        (
            SELECT min(obj_id) FROM arx_rltnp l
            WHERE l.ar_id = b.ar_id AND l.eff_dt <= b.today AND b.today < l.end_dt
                AND rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_OU')
        ) AS unit_now
    FROM balances b
),
both_views AS (
    SELECT snap_dt, amount, unit_then IS DISTINCT FROM unit_now AS moved,
        unnest([unit_then, unit_now]) AS ou_id, unnest([true, false]) AS as_was
    FROM placed
)
SELECT
    snap_dt, ou_id,
    coalesce(sum(amount) FILTER (as_was), 0)::DECIMAL(38, 2) AS as_was_lcy,
    coalesce(sum(amount) FILTER (NOT as_was), 0)::DECIMAL(38, 2) AS as_is_lcy,
    coalesce(sum(amount) FILTER (moved AND as_was), 0)::DECIMAL(38, 2) AS moved_out_lcy,
    coalesce(sum(amount) FILTER (moved AND NOT as_was), 0)::DECIMAL(38, 2) AS moved_in_lcy
FROM both_views
GROUP BY snap_dt, ou_id
