SELECT * FROM ac_ar_dim WHERE eff_dt <= DATE '2022-09-30' AND DATE '2022-09-30' < end_dt
