-- The albums under their band, with the numbers in a valid review.
WITH parsed AS (
    SELECT *, regexp_extract(review, '^([1-9]\d{0,5}) \((0|[1-9]\d?|100)%\)$', ['n', 'p']) AS parts
    FROM {{albums_view}}
)
SELECT * EXCLUDE (parts), TRY_CAST(parts.n AS INT) AS reviews, TRY_CAST(parts.p AS INT) AS score
FROM parsed
