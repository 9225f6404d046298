SELECT source_band_id, source_album_id, count(*) AS track_count,
    min(track_number) AS first_number, max(track_number) AS last_number
FROM track_rows
GROUP BY ALL
