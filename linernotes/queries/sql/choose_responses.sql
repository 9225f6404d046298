SELECT *, count(*) OVER (PARTITION BY url) AS attempts
FROM (SELECT DISTINCT * FROM responses)
QUALIFY row_number() OVER (
    PARTITION BY url ORDER BY status IS NOT DISTINCT FROM 200 DESC, attempt DESC
) = 1
