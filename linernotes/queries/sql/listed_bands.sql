-- Every entry of every successful attempt at a listing page, raw and cleaned.
WITH pages AS (
    SELECT DISTINCT url AS page_url, attempt, fetched_at,
        CASE WHEN json_valid(body) THEN body -> '$.aaData[*]' END AS entries
    FROM responses
    WHERE status = 200 AND contains(url, '/browse/ajax-letter/')
), entries AS (
    SELECT page_url, attempt, fetched_at, unnest(entries) AS entry,
        (generate_subscripts(entries, 1) - 1)::INT AS position
    FROM pages
)
SELECT page_url, attempt, fetched_at, position,
    entry ->> '$[0]' AS band,
    entry ->> '$[1]' AS country,
    entry ->> '$[2]' AS genre,
    entry ->> '$[3]' AS status_cell,
    regexp_extract(band, '^<a href=''(.+)''>(.+)</a>$', 1) AS band_url,
    regexp_extract(band, '^<a href=''(.+)''>(.+)</a>$', 2) AS name,
    regexp_extract(status_cell, '^<span class=".+">(.+)</span>$', 1) AS status,
    TRY_CAST(regexp_extract(band_url, '(?:^|/)(\d{1,18})$', 1) AS BIGINT) AS source_band_id,
    CASE
        WHEN json_array_length(entry) IS DISTINCT FROM 4 THEN 'bad_cells'
        WHEN coalesce(band_url, '') = '' THEN 'bad_link'
        WHEN source_band_id IS NULL THEN 'bad_id'
        WHEN coalesce(status, '') = '' THEN 'bad_status'
        ELSE 'ok'
    END AS verdict
FROM entries
