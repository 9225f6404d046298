WITH donated AS (
    SELECT source_album_id, source_band_id AS donor_band_id, track_number, track_name, track_length
    FROM track_rows
    QUALIFY source_band_id = min(source_band_id) OVER (PARTITION BY source_album_id)
), gaps AS (
    SELECT source_band_id, source_album_id FROM album_rows
    EXCEPT
    SELECT source_band_id, source_album_id FROM track_rows
)
SELECT DISTINCT * FROM gaps JOIN donated USING (source_album_id)
