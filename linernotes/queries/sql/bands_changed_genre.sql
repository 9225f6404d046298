SELECT *,
    (band_id IN (SELECT band_id FROM wh_band_genres WHERE phase_name IS NOT NULL))::INT
        AS changed_genre
FROM wh_bands
SEMI JOIN wh_band_genres USING (band_id)
