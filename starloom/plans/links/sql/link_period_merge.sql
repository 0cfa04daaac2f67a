-- A stretch starts on a start date whose eve no row of the same link covers.
WITH usable AS (
    SELECT * FROM arx_rltnp
    WHERE ar_id IS NOT NULL AND obj_id IS NOT NULL AND rltnp_tp_id IS NOT NULL AND eff_dt < end_dt
),
starts AS (
    SELECT DISTINCT ar_id, obj_id, rltnp_tp_id, eff_dt
    FROM usable u
    WHERE NOT EXISTS (
        SELECT 1 FROM usable e
        WHERE e.ar_id = u.ar_id AND e.obj_id = u.obj_id AND e.rltnp_tp_id = u.rltnp_tp_id
            AND e.eff_dt < u.eff_dt AND e.end_dt >= u.eff_dt
    )
)
SELECT s.ar_id, s.obj_id, s.rltnp_tp_id, s.eff_dt, max(u.end_dt) AS end_dt, count(*) AS source_rows
FROM usable u ASOF JOIN starts s USING (ar_id, obj_id, rltnp_tp_id, eff_dt)
GROUP BY ALL
