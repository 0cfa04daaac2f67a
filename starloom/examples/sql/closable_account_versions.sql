SELECT * FROM ac_ar_dim WHERE DATE '2022-09-30' BETWEEN eff_dt AND end_dt
