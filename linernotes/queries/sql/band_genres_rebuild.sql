SELECT band_id, genre_name, phase_name
FROM {{loadable_bands}} AS staged
JOIN wh_bands USING (source_band_id, band_name)
JOIN {{description_tags}} AS tags ON tags.genre = staged.genre
