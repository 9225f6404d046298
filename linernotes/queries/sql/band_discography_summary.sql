WITH releases AS (
    SELECT * FROM {{reviewed_albums}}
    QUALIFY album_id = min(album_id) OVER (PARTITION BY band_id, album_url)
)
SELECT band_id, count(album_id) AS releases,
    count(*) FILTER (album_type = 'Full-length') AS full_lengths,
    min(year) AS first_year, max(year) AS last_year,
    coalesce(sum(reviews), 0)::BIGINT AS review_count,
    sum(reviews * score) / sum(reviews) AS mean_score
FROM wh_bands
LEFT JOIN releases USING (band_id)
GROUP BY band_id
