-- The warehouse's descriptions take the place of the extract's.
WITH band_rows AS (
    SELECT genre FROM wh_bands
), fresh AS (
    SELECT band_id, genre_name, phase_name FROM wh_bands JOIN {{description_tags}} USING (genre)
)
SELECT *, 'added' AS change FROM (SELECT * FROM fresh EXCEPT SELECT * FROM wh_band_genres)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM wh_band_genres EXCEPT SELECT * FROM fresh)
