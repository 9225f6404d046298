-- The staged albums without their surrogate id.
SELECT * REPLACE (CASE WHEN regexp_full_match(year, ' *\d{4} *') THEN year::INT END AS year)
FROM (SELECT DISTINCT * FROM {{csv_round_trip}})
