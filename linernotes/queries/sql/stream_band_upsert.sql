SELECT source_band_id, name, genre, country, status, band_url AS url,
    min(fetched_at) OVER (PARTITION BY source_band_id) AS first_seen,
    fetched_at AS last_seen
FROM {{listed_bands}}
WHERE verdict = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY source_band_id
    ORDER BY fetched_at DESC, page_url DESC, attempt DESC, position DESC
) = 1
