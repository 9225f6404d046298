-- The true counts behind the estimates of distinct titles and releases.
SELECT genre_name, count(DISTINCT title) AS titles, count(DISTINCT source_album_id) AS releases
FROM {{parsed_tracks}}
JOIN wh_bands USING (source_band_id, band_name)
JOIN wh_band_genres USING (band_id)
GROUP BY genre_name
