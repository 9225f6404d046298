WITH cells AS (
    SELECT 'band_rows' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM band_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'album_rows', *
    FROM (SELECT COLUMNS(*)::TEXT FROM album_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'track_rows', *
    FROM (SELECT COLUMNS(*)::TEXT FROM track_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CASE
        WHEN column_name NOT IN ('source_band_id', 'source_album_id', 'track_number')
        THEN max(length(value))::INT
    END AS max_length
FROM cells
GROUP BY table_name, column_name
