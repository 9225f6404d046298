SELECT country, count(*) AS row_count,
    first_value(country) OVER (
        PARTITION BY trim(lower(strip_accents(country)), ' ') ORDER BY count(*) DESC, country
    ) AS usual_spelling
FROM band_rows
WHERE country <> ''
GROUP BY country
QUALIFY country <> usual_spelling
