WITH hosts AS (
    SELECT DISTINCT split_part(url, '/', 3) AS host
    FROM responses
    WHERE regexp_matches(url, '^https://[^/]+/browse/ajax-letter/')
), letters AS (
    SELECT host, letter,
        'https://' || host || '/browse/ajax-letter/l/' || letter
            || '/json?sEcho=1&iDisplayStart=' AS stem
    FROM hosts, unnest(string_split('ABCDEFGHIJKLMNOPQRSTUVWXYZ', '') || ['NBR', '~']) AS l(letter)
), totals AS (
    SELECT host, letter, stem,
        CASE WHEN json_valid(body) THEN body ->> '$.iTotalRecords' END AS announced,
        CASE WHEN regexp_full_match(announced, '\d{1,18}') THEN announced::BIGINT END AS total
    FROM letters
    LEFT JOIN {{latest_successes}} ON url = stem || '0&iDisplayLength=500'
), pages AS (
    SELECT *, stem || page_offset || '&iDisplayLength=500' AS url
    FROM totals, unnest(range(0, greatest(total, 1), 500)) AS o(page_offset)
)
SELECT host, letter, page_offset, total, url,
    url IN (SELECT url FROM responses WHERE status = 200) AS landed
FROM pages
