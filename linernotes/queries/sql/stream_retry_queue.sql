SELECT url, state, attempts, last_status, last_fetched_at
FROM {{request_states}}
