WITH gaps AS (
    SELECT *, year - lag(year) OVER (PARTITION BY source_band_id ORDER BY year) AS gap
    FROM (SELECT DISTINCT source_band_id, year FROM wh_albums WHERE year IS NOT NULL)
), periods AS (
    SELECT *,
        1 + count(*) FILTER (gap > 5) OVER (PARTITION BY source_band_id ORDER BY year) AS period
    FROM gaps
)
SELECT source_band_id, period::INT AS period, min(year) AS first_year, max(year) AS last_year,
    count(DISTINCT album_url) AS releases, first(gap ORDER BY year) AS gap_years
FROM periods
JOIN wh_albums USING (source_band_id, year)
GROUP BY ALL
