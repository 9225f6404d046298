SELECT url, kind, attempts, last_status, state AS decision
FROM {{request_states}}
WHERE state IN ('retry', 'exhausted')
