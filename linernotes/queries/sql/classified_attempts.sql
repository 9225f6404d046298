-- Each attempt once, with the kind of page that it asked for.
SELECT DISTINCT url, attempt, status, fetched_at,
    CASE
        WHEN contains(url, '/browse/ajax-letter/') THEN 'listing'
        WHEN contains(url, '/band/discography/') THEN 'discography'
        WHEN contains(url, '/albums/') THEN 'album'
        ELSE 'other'
    END AS kind
FROM responses
