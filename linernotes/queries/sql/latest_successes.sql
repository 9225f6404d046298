-- The last successful attempt at each URL.
SELECT DISTINCT url, attempt, body
FROM responses
WHERE status = 200
QUALIFY attempt = max(attempt) OVER (PARTITION BY url)
