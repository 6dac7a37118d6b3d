SELECT * FROM {{closing_date}}
