SELECT DISTINCT source_band_id, genre_name, phase_name
FROM band_rows
JOIN {{description_tags}} USING (genre)
