SELECT row_number() OVER (ORDER BY source_band_id) AS band_id, source_band_id, band_name, genre,
    country AS country_name, band_status, band_url, 0 AS deleted,
    coalesce(tags, 0) AS tag_count, coalesce(albums, 0) AS album_count
FROM {{loadable_bands}}
LEFT JOIN (SELECT genre, count(*) AS tags FROM {{description_tags}} GROUP BY ALL) USING (genre)
LEFT JOIN (
    SELECT source_band_id, band_name, count(*) AS albums FROM {{staged_album_rows}} GROUP BY ALL
) USING (source_band_id, band_name)
