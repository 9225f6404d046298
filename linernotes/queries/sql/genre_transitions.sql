WITH held AS (
    SELECT band_id, genre_name,
        bool_or(coalesce(phase_name, 'early') = 'early') AS early,
        bool_or(coalesce(phase_name, 'later') = 'later') AS later
    FROM wh_band_genres
    GROUP BY ALL
)
SELECT dropped.genre_name AS from_genre, gained.genre_name AS to_genre, count(*) AS band_count,
    count(*) / sum(count(*)) OVER (PARTITION BY dropped.genre_name) AS share
FROM held AS dropped
JOIN held AS gained USING (band_id)
WHERE dropped.early AND NOT dropped.later AND gained.later AND NOT gained.early
GROUP BY dropped.genre_name, gained.genre_name
