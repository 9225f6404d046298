-- The bands from the listing pages take the place of the saved extract.
WITH band_rows AS MATERIALIZED (SELECT * FROM {{ingest_bands}})
SELECT country AS country_name, genre_name, count(*) AS band_count
FROM {{loadable_bands}}
JOIN {{description_tags}} USING (genre)
WHERE country IS NOT NULL
GROUP BY ALL
