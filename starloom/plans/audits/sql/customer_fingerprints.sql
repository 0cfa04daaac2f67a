WITH combinations AS (
    SELECT
        cst_id, unq_id_in_src_stm, cst_tp_id, cst_lcs_tp_id,
        sha256(array_to_string(
            [coalesce(v, '$') FOR v IN [cst_id, unq_id_in_src_stm, cst_tp_id, cst_lcs_tp_id]], '*'
        )) AS fingerprint,
        count(*) AS row_count
    FROM cst GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY fingerprint) > 1 AS ambiguous FROM combinations
