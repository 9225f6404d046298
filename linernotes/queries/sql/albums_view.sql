SELECT band_id, album_id, album_name, album_type, year, review, album_url
FROM wh_albums
JOIN wh_bands USING (source_band_id, band_name)
