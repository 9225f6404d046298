SELECT source_album_id, count(*) AS track_count, count(seconds) AS timed_tracks,
    sum(seconds)::BIGINT AS total_seconds, max(seconds) AS longest_seconds
FROM (
    SELECT DISTINCT source_album_id, track_number, track_name, track_length, seconds
    FROM {{parsed_tracks}}
)
GROUP BY source_album_id
