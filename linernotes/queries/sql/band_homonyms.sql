-- DuckDB recomposes after dropping marks, which groups names in the same way.
WITH named AS (
    SELECT *, trim(lower(strip_accents(band_name)), ' ') AS folded FROM wh_bands
)
SELECT band.band_id, band.band_name, min(other.band_id) AS group_id,
    count(DISTINCT other.source_band_id) AS group_bands,
    count(*) FILTER (
        other.country_id = band.country_id AND other.source_band_id <> band.source_band_id
    ) > 0 AS same_country
FROM named AS band
JOIN named AS other USING (folded)
GROUP BY band.band_id, band.band_name
HAVING group_bands > 1
