WITH pages AS (
    SELECT host, letter, total,
        CASE WHEN json_valid(body) THEN body -> '$.aaData' END AS list,
        CASE WHEN json_type(list) = 'ARRAY' THEN json_array_length(list) END AS listed
    FROM {{plan_listing_requests}}
    LEFT JOIN {{latest_successes}} USING (url)
)
SELECT host, letter, total, count(*) AS pages_planned, count(listed) AS pages_read,
    coalesce(sum(listed), 0)::BIGINT AS entries, total - entries AS missing
FROM pages
GROUP BY host, letter, total
