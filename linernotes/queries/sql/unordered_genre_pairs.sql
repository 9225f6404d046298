-- The genre combinations without their surrogate id.
WITH tags AS MATERIALIZED (
    SELECT band_id, dense_rank() OVER by_name - 1 AS id, row_number() OVER by_name AS serial
    FROM wh_band_genres
    WINDOW by_name AS (ORDER BY genre_name)
)
SELECT one.id AS stg_genre_id, other.id AS related_stg_genre_id
FROM tags AS one
JOIN tags AS other ON one.band_id = other.band_id AND one.serial < other.serial
