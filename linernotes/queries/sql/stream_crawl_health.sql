SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, kind,
    count(*) AS requests,
    count(*) FILTER (status IS NULL) AS connection_errors,
    count(*) FILTER (status <> 200) AS http_errors,
    count(*) FILTER (status IS DISTINCT FROM 200) / count(*) AS error_share
FROM {{classified_attempts}}
GROUP BY 1, 2
