SELECT * FROM {{albums_view}} ORDER BY band_id, album_id LIMIT 1000
