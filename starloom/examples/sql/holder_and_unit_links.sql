SELECT * FROM arx_rltnp
WHERE rltnp_tp_id IN (sha256('CL|AR_X_IP_TP|AR_X_CST'), sha256('CL|AR_X_IP_TP|AR_X_OU'))
