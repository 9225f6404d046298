WITH releases AS (
    SELECT source_band_id, album_url, album_type, year
    FROM wh_albums
    QUALIFY album_id = min(album_id) OVER (PARTITION BY source_band_id, album_url)
)
SELECT source_band_id, source_album_id, track_number, track_name, band_id, country_name,
    album_type, year, (floor(year / 10) * 10)::INT AS decade, seconds
FROM {{parsed_tracks}}
LEFT JOIN wh_bands USING (source_band_id, band_name)
LEFT JOIN wh_countries USING (country_id)
LEFT JOIN releases USING (source_band_id, album_url)
