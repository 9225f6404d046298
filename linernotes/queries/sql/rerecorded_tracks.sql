SELECT source_band_id, title, count(DISTINCT source_album_id) AS releases,
    min(source_album_id) AS first_album_id,
    min(seconds) AS shortest_seconds, max(seconds) AS longest_seconds
FROM {{parsed_tracks}}
WHERE title IS NOT NULL
GROUP BY source_band_id, title
HAVING releases >= 2
