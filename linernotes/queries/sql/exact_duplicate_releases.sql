-- Every pair of releases with nearly the same titles, by comparing all that share one.
WITH titles AS (
    SELECT *, count(*) OVER (PARTITION BY source_album_id) AS size
    FROM (SELECT DISTINCT source_album_id, title FROM {{parsed_tracks}} WHERE title IS NOT NULL)
    QUALIFY size >= 4
)
SELECT a.source_album_id AS album_a, b.source_album_id AS album_b,
    count(*) / (max(a.size) + max(b.size) - count(*)) AS jaccard
FROM titles AS a
JOIN titles AS b USING (title)
WHERE a.source_album_id < b.source_album_id
GROUP BY a.source_album_id, b.source_album_id
HAVING 10 * count(*) >= 7 * (max(a.size) + max(b.size) - count(*))
