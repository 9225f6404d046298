SELECT genre, count(*) AS band_count FROM wh_bands GROUP BY ALL
