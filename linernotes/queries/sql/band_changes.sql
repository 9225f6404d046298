WITH compared AS (
    SELECT band.source_band_id, unnest([
        {change: 'genre', old_value: band.genre, new_value: extracted.genre},
        {change: 'country', old_value: country_name, new_value: country},
        {change: 'status', old_value: band_status, new_value: status}
    ], recursive := true)
    FROM band_rows AS extracted
    JOIN wh_bands AS band ON band.source_band_id = extracted.source_band_id AND band_name = name
    LEFT JOIN wh_countries USING (country_id)
), known AS (
    SELECT source_band_id, list(band_name ORDER BY band_id DESC) AS names FROM wh_bands GROUP BY ALL
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
UNION
SELECT source_band_id, 'renamed', names[1], name
FROM band_rows JOIN known USING (source_band_id)
WHERE NOT list_contains(names, name)
UNION
SELECT source_band_id, 'new', NULL, NULL FROM band_rows ANTI JOIN known USING (source_band_id)
UNION
SELECT source_band_id, 'gone', NULL, NULL FROM known ANTI JOIN band_rows USING (source_band_id)
