SELECT * FROM (${dim_resource_load})
