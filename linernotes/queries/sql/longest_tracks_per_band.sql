SELECT source_band_id,
    row_number() OVER (
        PARTITION BY source_band_id
        ORDER BY seconds DESC, source_album_id, track_number NULLS LAST, track_name NULLS LAST
    )::INT AS rank,
    source_album_id, track_number, track_name, seconds
FROM (
    SELECT DISTINCT source_band_id, source_album_id, track_number, track_name, seconds
    FROM {{parsed_tracks}}
    WHERE seconds IS NOT NULL
)
QUALIFY rank <= 3
