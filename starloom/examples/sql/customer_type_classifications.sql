SELECT cst_tp_id, count(*) AS row_count, sha256('CL|CST_TP|' || cst_tp_id) AS cl_id
FROM cst
GROUP BY cst_tp_id
