WITH merged AS (
    SELECT country_id, country_name, deleted,
        CASE
            WHEN country_id IS NULL THEN 'inserted'
            WHEN stg_country_id IS NULL THEN 'flagged'
            ELSE 'kept'
        END AS action
    FROM wh_countries
    FULL JOIN {{dim_countries}} USING (country_name)
)
SELECT
    coalesce(
        country_id,
        greatest(max(country_id) OVER (), 0)
            + row_number() OVER (PARTITION BY action ORDER BY country_name)
    ) AS country_id,
    country_name,
    CASE action WHEN 'inserted' THEN 0 WHEN 'flagged' THEN 1 ELSE deleted END AS deleted,
    action
FROM merged
