SELECT source_band_id, source_album_id, count(*) AS track_count,
    count(*) - count(track_number) AS null_numbers,
    count(track_number) - count(DISTINCT track_number) AS repeated_numbers,
    greatest(max(track_number), 0) - count(DISTINCT track_number) FILTER (track_number > 0)
        AS missing_numbers
FROM track_rows
GROUP BY source_band_id, source_album_id
HAVING null_numbers + repeated_numbers + missing_numbers > 0
