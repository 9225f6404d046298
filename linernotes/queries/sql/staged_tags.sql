-- The tags of the staged bands with their genre ids, without the band's surrogate id.
SELECT stg_genre_id, genre_name, phase_name
FROM {{staged_band_rows}}
JOIN {{description_tags}} USING (genre)
JOIN {{dim_genres}} USING (genre_name)
