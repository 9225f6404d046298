SELECT source_band_id, name, genre, country, status, band_url AS url
FROM {{listed_bands}} AS listed
SEMI JOIN {{latest_successes}} AS page ON page.url = page_url AND page.attempt = listed.attempt
WHERE verdict = 'ok'
