WITH problems(problem, source_band_id, source_album_id) AS (
    SELECT 'album_without_band', source_band_id, source_album_id
    FROM album_rows ANTI JOIN band_rows USING (source_band_id)
    UNION ALL
    SELECT 'album_name_mismatch', album.source_band_id, source_album_id
    FROM album_rows AS album
    ANTI JOIN band_rows AS band
        ON band.source_band_id = album.source_band_id AND band.name = album.band_name
    WHERE album.source_band_id IN (SELECT source_band_id FROM band_rows)
    UNION ALL
    SELECT 'track_without_album', source_band_id, source_album_id
    FROM track_rows ANTI JOIN album_rows USING (source_band_id, source_album_id)
    UNION ALL
    SELECT 'band_without_album', source_band_id, NULL
    FROM band_rows ANTI JOIN album_rows USING (source_band_id)
)
SELECT *, count(*) AS row_count FROM problems GROUP BY ALL
