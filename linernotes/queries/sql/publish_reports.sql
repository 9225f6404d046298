SELECT 'albums_view' AS report, count(*) AS row_count FROM {{albums_view}}
UNION ALL SELECT 'band_countries_view', count(*) FROM {{band_countries_view}}
UNION ALL SELECT 'bands_per_genre', count(*) FROM {{bands_per_genre}}
UNION ALL SELECT 'first_albums', count(*) FROM {{first_albums}}
UNION ALL SELECT 'country_genre_counts', count(*) FROM {{country_genre_counts}}
UNION ALL SELECT 'bands_changed_genre', least(count(*), 100) FROM {{bands_changed_genre}}
UNION ALL SELECT 'band_genre_timeline', count(*) FROM {{band_genre_timeline}} WHERE band_id = 112919
UNION ALL SELECT 'band_lookup', count(*) FROM {{band_lookup}}
