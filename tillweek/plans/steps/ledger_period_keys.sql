SELECT DISTINCT COLUMNS('^fisc_') FROM {{postings_with_period_keys}}
