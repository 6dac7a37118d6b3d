-- Sets grow one barcode at a time, each keeping a row for every assortment that contains it.
WITH RECURSIVE listed AS (
    SELECT DISTINCT gtin, dense_rank() OVER (ORDER BY sold_to_nbr, fisc_yr_pd) AS assortment
    FROM {{unit_sales}}
),
singles AS MATERIALIZED (
    SELECT *, max(assortment) OVER () AS total, count(*) OVER (PARTITION BY gtin) AS hits
    FROM listed
    QUALIFY hits >= 25 AND 100 * hits >= total
),
found (members, assortment, assortment_count, by_chance, support) AS (
    SELECT [gtin], assortment, hits, hits / total, hits / total FROM singles
    UNION ALL
    SELECT
        list_append(members, gtin) AS grown,
        assortment,
        count(*) OVER (PARTITION BY members, gtin) AS grown_count,
        by_chance * hits / total,
        grown_count / total
    FROM found JOIN singles USING (assortment)
    WHERE gtin > members[-1]
    QUALIFY grown_count >= 25 AND 100 * grown_count >= total
)
SELECT DISTINCT
    array_to_string(members, ',') AS gtins,
    len(members)::INTEGER AS set_size,
    assortment_count,
    support,
    support / by_chance AS lift
FROM found
WHERE set_size > 1
