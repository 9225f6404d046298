WITH held AS (
    SELECT band_id, genre_name, count(*) OVER (PARTITION BY genre_name) AS bands
    FROM (SELECT DISTINCT band_id, genre_name FROM wh_band_genres)
), ties AS (
    SELECT one.genre_name, other.genre_name AS related_genre, one.bands AS a, other.bands AS b,
        count(*) AS shared_bands
    FROM held AS one
    JOIN held AS other ON one.band_id = other.band_id AND one.genre_name <> other.genre_name
    GROUP BY ALL
)
SELECT genre_name, related_genre,
    row_number() OVER (PARTITION BY genre_name ORDER BY shared_bands DESC, related_genre)::INT
        AS rank,
    shared_bands,
    shared_bands / (a + b - shared_bands) AS jaccard,
    shared_bands * total / (a * b) AS lift
FROM ties, (SELECT count(DISTINCT band_id) AS total FROM held)
QUALIFY rank <= 10
