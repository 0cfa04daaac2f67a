SELECT * FROM (${dim_resource_load}) WHERE eff_dt < (SELECT max(snap_dt) FROM ri)
