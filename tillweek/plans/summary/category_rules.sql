-- The commercial category of each classified unit and ledger category.
WITH core AS (
    SELECT unnest(categories) AS catg_nm, label
    FROM (
        VALUES
            ('CEREAL', [
                'CEREAL', 'CEREAL ALTERNATIVES', 'COLD CEREAL', 'HOT CEREAL', 'OTHER CONVENIENCE',
                'RTEC'
            ]),
            ('COOKIES & OTHER', ['COOKIES', 'INGREDIENTS']),
            ('FROZEN BREAKFAST', ['FROZEN BREAKFAST', 'HANDHELD', 'SYRUP CARRIERS']),
            ('PWS', [
                'BARS', 'BEVERAGES', 'DRINKABLE BREAKFAST', 'FRUIT SNACKS', 'H&W BEVERAGES',
                'TOASTER PASTRIES'
            ]),
            ('SALTY SNACKING', ['CRACKERS', 'SALTY SNACKS']),
            ('VEGGIE', ['FROZEN MEALS', 'PLANT PROTEIN ADJACENCY', 'VEGGIE'])
    ) AS rules (label, categories)
)
SELECT 'K1' AS dp_bu_cd, catg_nm, label AS comrcl_catg_cd FROM core
UNION ALL
SELECT unnest(['ORVELLE', 'N&I', 'INSURGENT BRANDS']), catg_nm, 'NATURAL & INSURGENT'
FROM (
    SELECT catg_nm FROM core WHERE catg_nm NOT IN ('RTEC', 'BEVERAGES')
    UNION ALL
    SELECT 'MEAT SNACK ALTERNATIVES'
)
