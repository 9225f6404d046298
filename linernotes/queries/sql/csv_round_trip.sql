SELECT source_band_id, nullif(band_name, '') AS band_name, source_album_id,
    nullif(album_name, '') AS album_name, nullif(album_type, '') AS album_type,
    nullif(year, '') AS year, nullif(review, '') AS review, nullif(album_url, '') AS album_url
FROM album_rows
