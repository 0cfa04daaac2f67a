-- Overlapping loads leave what a single load leaves.
SELECT * FROM (${dim_customer_load})
