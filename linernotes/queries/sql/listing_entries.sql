SELECT page_url, position, band, country, genre, status_cell AS status, verdict
FROM {{listed_bands}} AS listed
SEMI JOIN {{latest_successes}} AS page ON page.url = page_url AND page.attempt = listed.attempt
