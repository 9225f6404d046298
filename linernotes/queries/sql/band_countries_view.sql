SELECT country_id, band_id
FROM wh_bands
SEMI JOIN wh_countries USING (country_id)
