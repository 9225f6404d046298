WITH survivors AS (
    SELECT max(band_id) AS band_id, source_band_id, list(band_name ORDER BY band_id) AS names
    FROM wh_bands
    GROUP BY source_band_id
), tag_counts AS (
    SELECT source_band_id, count(DISTINCT (genre_name, phase_name)) AS tags
    FROM wh_band_genres JOIN wh_bands USING (band_id)
    GROUP BY source_band_id
), album_counts AS (
    SELECT source_band_id, count(DISTINCT album_url) AS albums FROM wh_albums GROUP BY 1
)
SELECT band_id, source_band_id, names[-1] AS band_name, array_pop_back(names) AS former_names,
    coalesce(tags, 0) AS tag_count, coalesce(albums, 0) AS album_count
FROM survivors
LEFT JOIN tag_counts USING (source_band_id)
LEFT JOIN album_counts USING (source_band_id)
