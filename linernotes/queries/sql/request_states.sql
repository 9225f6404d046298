-- Where each URL stands under the retry policy.
WITH requests AS (
    SELECT url, kind, count(*) AS attempts,
        last(status ORDER BY attempt) AS last_status,
        last(fetched_at ORDER BY attempt) AS last_fetched_at,
        count(*) FILTER (status = 200) > 0 AS done
    FROM {{classified_attempts}}
    GROUP BY url, kind
), limited AS (
    SELECT *,
        CASE
            WHEN kind = 'listing' THEN 4
            WHEN kind = 'discography' AND last_status IS NULL THEN 3
            WHEN kind = 'album' AND last_status = 520 THEN 2
        END AS allowed
    FROM requests
)
SELECT url, kind, attempts, last_status, last_fetched_at,
    CASE
        WHEN done THEN 'done'
        WHEN allowed IS NULL THEN 'failed'
        WHEN attempts < allowed THEN 'retry'
        ELSE 'exhausted'
    END AS state
FROM limited
