WITH accepted AS (
    SELECT * FROM (
        SELECT DISTINCT cst_id, snap_dt,
            [unq_id_in_src_stm, cst_tp_id, cst_tp, cst_lcs_tp_id, eff_cst_dt, end_cst_dt] AS watched
        FROM cst WHERE cst_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY cst_id, snap_dt) = 1
),
pairs AS (
    SELECT *, lag(snap_dt) OVER timeline AS prev_dt, lag(watched) OVER timeline AS earlier
    FROM accepted
    WINDOW timeline AS (PARTITION BY cst_id ORDER BY snap_dt)
),
cells AS (
    SELECT cst_id, snap_dt,
        unnest([
            'unq_id_in_src_stm', 'cst_tp_id', 'cst_tp', 'cst_lcs_tp_id', 'eff_cst_dt', 'end_cst_dt'
        ]) AS column_nm,
        prev_dt, unnest(earlier) AS old_value, unnest(watched) AS new_value
    FROM pairs WHERE prev_dt IS NOT NULL
)
SELECT *,
    coalesce(
        translate(old_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(new_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz'),
        false
    ) AS cosmetic
FROM cells
WHERE old_value IS DISTINCT FROM new_value
