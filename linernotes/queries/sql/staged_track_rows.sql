-- The staged tracks without their surrogate id.
SELECT source_band_id, nullif(band_name, '') AS band_name, source_album_id,
    nullif(album_name, '') AS album_name, nullif(album_url, '') AS album_url,
    nullif(track_name, '') AS track_name, track_number, nullif(track_length, '') AS track_length
FROM track_rows
WHERE track_number IS NOT NULL
