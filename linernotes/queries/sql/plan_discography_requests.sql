WITH requests AS (
    SELECT source_band_id, name AS band_name,
        'https://catalog.example/band/discography/id/' || source_band_id || '/tab/all' AS url
    FROM band_rows
)
SELECT *, url IN (SELECT url FROM responses WHERE status = 200) AS landed
FROM requests
