-- DuckDB has no look-ahead, so each comma is tested against the text that follows it.
WITH separated AS (
    SELECT genre, coalesce(array_to_string([
        CASE
            WHEN genre[i] = ',' AND NOT regexp_matches(genre[i + 1:], '^[^(]*\)($|[^\pL\pN_])')
            THEN ';' ELSE genre[i]
        END
        FOR i IN range(1, length(genre) + 1)
    ], ''), '') AS text
    FROM (SELECT DISTINCT genre FROM band_rows WHERE genre IS NOT NULL)
), pieces AS (
    SELECT genre, unnest(
        lower(text)
            .replace(chr(8203), '')
            .replace(chr(1089), 'c')
            .regexp_replace('([\pL\pN_])\(', '\1 (', 'g')
            .regexp_replace('\)/? ', '); ', 'g')
            .replace(' - ', ' ')
            .string_split(';')
    ) AS piece
    FROM separated
), noted AS (
    SELECT genre, regexp_replace(piece, ' \(.+\)\n?$', '') AS clause,
        unnest(string_split_regex(regexp_extract(piece, ' \((.+)\)\n?$', 1), '[,/\\]')) AS note
    FROM pieces
)
SELECT DISTINCT genre, regexp_replace(clause, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS clause,
    nullif(regexp_extract(note, '^[\s\pZ]*(early|mid|later)[\s\pZ]*$', 1), '') AS phase_name
FROM noted
