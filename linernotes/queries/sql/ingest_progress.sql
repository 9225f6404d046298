WITH counts AS (
    SELECT (SELECT count(*) FROM album_rows) AS albums,
        count(DISTINCT album_url) AS albums_done, count(*) AS tracks
    FROM track_rows
)
SELECT *, 100 * albums_done / nullif(albums, 0) AS percentage,
    100 * tracks / nullif(percentage, 0) AS estimated
FROM counts
