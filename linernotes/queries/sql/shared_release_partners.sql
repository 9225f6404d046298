WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY source_band_id) AS releases
    FROM (SELECT DISTINCT source_band_id, source_album_id FROM album_rows)
)
SELECT a.source_band_id AS band_a, b.source_band_id AS band_b, count(*) AS shared_releases,
    count(*) / (max(a.releases) + max(b.releases) - count(*)) AS jaccard
FROM credits AS a
JOIN credits AS b USING (source_album_id)
WHERE a.source_band_id < b.source_band_id
GROUP BY ALL
