SELECT * FROM {{common_cutoff}}
