WITH held AS (
    SELECT *,
        count(DISTINCT band_id) OVER () AS world_bands,
        count(DISTINCT band_id) OVER (PARTITION BY country_name) AS country_bands,
        count(*) OVER (PARTITION BY genre_name) AS genre_bands
    FROM (
        SELECT DISTINCT country_name, band_id, genre_name
        FROM wh_band_genres
        JOIN wh_bands USING (band_id)
        JOIN wh_countries USING (country_id)
    )
), lifts AS (
    SELECT country_name, genre_name, count(*) AS band_count,
        count(*) * max(world_bands) / (max(country_bands) * max(genre_bands)) AS lift
    FROM held
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT country_name, genre_name,
    row_number() OVER (PARTITION BY country_name ORDER BY lift DESC, genre_name)::INT AS rank,
    band_count, lift
FROM lifts
QUALIFY rank <= 3
