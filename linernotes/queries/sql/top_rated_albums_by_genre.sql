WITH rated AS (
    SELECT DISTINCT genre_name, album_id, album_name, score, reviews
    FROM {{reviewed_albums}}
    JOIN wh_band_genres USING (band_id)
    WHERE score IS NOT NULL
    QUALIFY album_id = min(album_id) OVER (PARTITION BY genre_name, album_url)
)
SELECT genre_name,
    row_number() OVER (PARTITION BY genre_name ORDER BY score DESC, reviews DESC, album_id)::INT
        AS rank,
    album_id, album_name, score, reviews AS review_count
FROM rated
QUALIFY rank <= 10
