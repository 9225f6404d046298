SELECT country, genre_name, count(DISTINCT source_band_id) AS band_count
FROM band_rows
JOIN {{description_tags}} USING (genre)
WHERE country <> ''
GROUP BY country, genre_name
