SELECT phased.band_id, core.genre_name AS core_genre,
    CASE phased.phase_name WHEN 'early' THEN phased.genre_name END AS early,
    CASE phased.phase_name WHEN 'mid' THEN phased.genre_name END AS mid,
    CASE phased.phase_name WHEN 'later' THEN phased.genre_name END AS later
FROM wh_band_genres AS phased
LEFT JOIN wh_band_genres AS core ON core.band_id = phased.band_id AND core.phase_name IS NULL
WHERE phased.phase_name IN ('early', 'mid', 'later')
