-- The staged bands that have a name and are the only row of their id.
SELECT *
FROM {{staged_band_rows}}
QUALIFY count(*) OVER (PARTITION BY source_band_id) = 1 AND band_name IS NOT NULL
