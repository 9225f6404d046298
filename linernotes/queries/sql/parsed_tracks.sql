-- The track rows with their comparable title and their length in seconds.
WITH split AS (
    SELECT *, [TRY_CAST(part AS BIGINT) FOR part IN string_split(track_length, ':')] AS parts
    FROM track_rows
)
SELECT * EXCLUDE (parts), nullif(trim(lower(track_name), ' '), '') AS title,
    CASE
        WHEN regexp_full_match(track_length, '(\d{1,3}|\d{1,2}:[0-5]\d):[0-5]\d')
        THEN coalesce(parts[-3], 0) * 3600 + parts[-2] * 60 + parts[-1]
    END AS seconds
FROM split
