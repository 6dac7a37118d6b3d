SELECT * FROM {{stacked_sections}}
