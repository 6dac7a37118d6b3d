SELECT * FROM {{closing_quarter_totals}} UNION ALL SELECT * FROM {{closing_year_totals}}
