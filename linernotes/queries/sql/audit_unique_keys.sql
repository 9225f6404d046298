SELECT 'dk_bands' AS index_name, source_band_id, NULL::BIGINT AS source_album_id,
    count(*) AS row_count
FROM {{staged_band_rows}}
GROUP BY source_band_id
HAVING count(*) > 1
UNION ALL
SELECT 'dk_albums', source_band_id, source_album_id, count(*)
FROM {{staged_album_rows}}
GROUP BY source_band_id, source_album_id
HAVING count(*) > 1
