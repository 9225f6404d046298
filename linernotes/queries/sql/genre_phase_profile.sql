WITH lists AS (
    SELECT band_id,
        list(genre_name ORDER BY genre_name) FILTER (phase_name IS NULL) AS core,
        list(genre_name ORDER BY genre_name) FILTER (phase_name = 'early') AS early,
        list(genre_name ORDER BY genre_name) FILTER (phase_name = 'mid') AS mid,
        list(genre_name ORDER BY genre_name) FILTER (phase_name = 'later') AS later
    FROM (SELECT DISTINCT * FROM wh_band_genres)
    GROUP BY band_id
)
SELECT band_id,
    coalesce(core, []) || coalesce(early, []) AS early_phase,
    coalesce(core, []) || coalesce(mid, []) AS mid_phase,
    coalesce(core, []) || coalesce(later, []) AS later_phase
FROM lists
