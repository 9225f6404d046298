WITH items(index_name, source_band_id, prefix, phase_name) AS (
    SELECT 'dk_band_genres', source_band_id, left(genre_name, 40), phase_name
    FROM {{band_genres_normalize}}
    WHERE phase_name IS NOT NULL
    UNION ALL
    SELECT 'dk_countries', NULL, left(country_name, 50), NULL FROM {{dim_countries}}
    UNION ALL
    SELECT 'dk_genres', NULL, left(genre_name, 50), NULL FROM {{dim_genres}}
)
SELECT *, count(*) AS row_count FROM items GROUP BY ALL HAVING count(*) > 1
