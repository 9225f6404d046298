-- The distinct tags of each distinct genre description.
WITH words AS (
    SELECT genre, phase_name, unnest(
        replace(rewritten, ' with ', '/').replace(' and ', '/').string_split_regex('[/ ]')
    ).regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS word
    FROM {{genre_clauses}}
    JOIN {{genre_rewrites}} USING (clause)
)
SELECT DISTINCT genre, phase_name,
    CASE word
        WHEN 'post' THEN 'post-metal'
        WHEN 'hard' THEN 'hard-rock'
        WHEN 'soft' THEN 'soft-rock'
        WHEN 'electronics' THEN 'power-electronics'
        WHEN 'atmoshpheric' THEN 'atmospheric'
        WHEN 'world' THEN 'world-music'
        ELSE regexp_replace(word, '-$', '-metal')
    END AS genre_name
FROM words
WHERE word NOT IN ('', 'metal', 'elements', 'influences', 'music')
