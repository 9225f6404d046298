SELECT DISTINCT source_band_id, band_name, source_album_id, album_name, album_url,
    album_url IN (SELECT album_url FROM failed_albums) AS failed_before
FROM album_rows
WHERE album_url NOT IN (SELECT album_url FROM track_rows)
