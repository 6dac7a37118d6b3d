SELECT * FROM {{unpublished_summary}}
