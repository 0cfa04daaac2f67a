SELECT * FROM ac_ar_dim WHERE eff_dt <= DATE '2022-09-30' AND end_dt >= DATE '9999-12-31'
