WITH staged AS (
    SELECT source_band_id, band_name, album_name, album_type, year, review, album_url
    FROM {{staged_album_rows}}
    WHERE album_url IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY source_band_id, album_url) = 1
), stored AS (
    SELECT * FROM wh_albums
    QUALIFY album_id = min(album_id) OVER (PARTITION BY source_band_id, album_url)
), merged AS (
    SELECT *, 'kept' AS action FROM stored ANTI JOIN staged USING (source_band_id, album_url)
    UNION ALL
    SELECT album_id, staged.*, 'updated' FROM staged JOIN stored USING (source_band_id, album_url)
    UNION ALL
    SELECT (SELECT greatest(max(album_id), 0) FROM wh_albums)
            + row_number() OVER (ORDER BY source_band_id, album_url),
        staged.*, 'inserted'
    FROM staged ANTI JOIN stored USING (source_band_id, album_url)
), track_counts AS (
    SELECT album_url, count(DISTINCT (track_number, track_name, track_length)) AS tracks
    FROM {{staged_track_rows}}
    GROUP BY album_url
)
SELECT merged.*, coalesce(tracks, 0) AS track_count
FROM merged LEFT JOIN track_counts USING (album_url)
