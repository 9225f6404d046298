WITH tagged AS (
    SELECT genre_name, year, album_url,
        count(DISTINCT album_url) OVER (PARTITION BY year) AS all_releases
    FROM {{albums_view}}
    JOIN wh_band_genres USING (band_id)
    WHERE year IS NOT NULL
), yearly AS (
    SELECT genre_name, year, all_releases, count(DISTINCT album_url) AS releases
    FROM tagged
    GROUP BY ALL
)
SELECT this.genre_name, this.year, this.releases, this.releases / this.all_releases AS share,
    this.releases - coalesce(previous.releases, 0) AS change,
    sum(this.releases) OVER (PARTITION BY this.genre_name ORDER BY this.year)::BIGINT
        AS running_total
FROM yearly AS this
LEFT JOIN yearly AS previous
    ON previous.genre_name = this.genre_name AND previous.year = this.year - 1
