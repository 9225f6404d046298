WITH staged AS (
    SELECT * FROM {{loadable_bands}}
), updates AS (
    SELECT * FROM staged WHERE country IS NOT NULL
)
SELECT band_id, source_band_id, band_name, genre, country_name, band_status, band_url,
    wh_bands.deleted, 'kept' AS action
FROM wh_bands
LEFT JOIN wh_countries USING (country_id)
ANTI JOIN updates USING (source_band_id, band_name)
UNION ALL
SELECT band_id, updates.*, deleted, 'updated'
FROM updates
JOIN wh_bands USING (source_band_id, band_name)
UNION ALL
SELECT (SELECT greatest(max(band_id), 0) FROM wh_bands)
        + row_number() OVER (ORDER BY source_band_id),
    staged.*, 0, 'inserted'
FROM staged
ANTI JOIN wh_bands USING (source_band_id, band_name)
