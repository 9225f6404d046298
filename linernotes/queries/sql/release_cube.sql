WITH albums AS (
    SELECT country_name, album_type, (floor(year / 10) * 10)::INT AS decade, album_url, band_id
    FROM wh_albums
    JOIN wh_bands USING (source_band_id, band_name)
    LEFT JOIN wh_countries USING (country_id)
)
SELECT grouping(country_name, album_type, decade)::INT AS level, country_name, album_type, decade,
    count(DISTINCT album_url) AS releases, count(DISTINCT band_id) AS bands
FROM albums
GROUP BY CUBE (country_name, album_type, decade)
HAVING count(*) > 0
