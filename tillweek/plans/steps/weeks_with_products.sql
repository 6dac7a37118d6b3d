SELECT * FROM {{current_weeks}} LEFT JOIN {{finished_products}} USING (gtin)
