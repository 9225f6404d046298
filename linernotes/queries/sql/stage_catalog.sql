WITH bands AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM {{staged_band_rows}}
), tags AS (
    SELECT id, genre_name, phase_name FROM bands JOIN {{description_tags}} USING (genre)
), pairs AS (
    SELECT unnest(range(count(*) * (count(*) - 1) // 2)) FROM tags GROUP BY id
), keyed(table_name, key) AS (
    SELECT 'stg_bands', source_band_id::TEXT FROM bands
    UNION ALL
    SELECT 'stg_albums', source_album_id || ' ' || source_band_id FROM {{staged_album_rows}}
    UNION ALL
    SELECT 'stg_tracks', NULL FROM {{staged_track_rows}}
    UNION ALL
    SELECT 'stg_countries', left(country_name, 50) FROM {{dim_countries}}
    UNION ALL
    SELECT 'stg_band_genres', id || ' ' || left(genre_name, 40) || ' ' || phase_name FROM tags
    UNION ALL
    SELECT 'stg_genres', left(genre_name, 50) FROM (SELECT DISTINCT genre_name FROM tags)
    UNION ALL
    SELECT unnest(['stg_genre_combos', 'stg_genre_permutations', 'stg_genre_permutations']), NULL
    FROM pairs
), counted AS (
    SELECT table_name, key, count(*) AS held FROM keyed GROUP BY ALL
)
SELECT table_name, coalesce(sum(held), 0)::BIGINT AS row_count,
    count(key) FILTER (held > 1) AS duplicate_keys
FROM unnest([
    'stg_bands', 'stg_albums', 'stg_tracks', 'stg_countries', 'stg_band_genres', 'stg_genres',
    'stg_genre_combos', 'stg_genre_permutations'
]) AS staged(table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
