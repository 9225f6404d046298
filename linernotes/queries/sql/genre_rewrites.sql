WITH glued AS (
    SELECT clause, list_reduce(
        [
            'nu ', 'new ', 'hard ', 'free ', 'post ', 'pop rock', 'trip hop', 'cloud rap',
            'bossa nova', 'spoken word', 'film score', 'world music', 'middle eastern',
            'ethnic music', 'game music', 'drum and bass', 'psychedellic rock',
            'power electronics', 'neue deutsche härte'
        ],
        lambda text, phrase: replace(text, phrase, replace(phrase, ' ', '-')),
        regexp_replace(clause, ' ''?n''? ', '''n''', 'g')
    ) AS text
    FROM (SELECT DISTINCT clause FROM {{genre_clauses}})
)
SELECT clause,
    replace(text, 'jazzy', 'jazz')
        .replace('a cappella', 'a-cappela')
        .replace('deathgrind', 'death grind')
        .regexp_replace('([^\s\pZ]+)core', '\1 hardcore', 'g')
        .replace('hard hardcore', 'hardcore')
        .regexp_replace('([^\s\pZ]+)''n''roll', '\1 rock''n''roll', 'g') AS rewritten
FROM glued
