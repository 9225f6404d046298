-- All valid track lengths of each release type, in order.
SELECT album_type, list(seconds ORDER BY seconds) AS lengths
FROM {{parsed_tracks}}
JOIN (SELECT DISTINCT source_album_id, album_type FROM album_rows) USING (source_album_id)
WHERE seconds IS NOT NULL AND album_type IS NOT NULL
GROUP BY album_type
