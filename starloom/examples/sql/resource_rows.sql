SELECT ri_id AS rsc_id, snap_dt, unq_id_in_src_stm AS rsc_code FROM ri
