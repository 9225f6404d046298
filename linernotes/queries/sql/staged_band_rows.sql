-- The staged bands without their surrogate id.
SELECT DISTINCT source_band_id, nullif(name, '') AS band_name, nullif(genre, '') AS genre,
    nullif(country, '') AS country, nullif(status, '') AS band_status, nullif(url, '') AS band_url
FROM band_rows
