"""Release analytics by band, genre, country and time, based on the warehouse albums table.

The table has one row per band and release, so releases are counted by distinct ``album_url``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    lag,
    lit,
    min_by,
    posexplode,
    sort_array,
    when,
)

from linernotes.analytics.genres import genres_by_band
from linernotes.functions.fields import decade, review_count, review_score
from linernotes.operators.cubes import distinct_count_cube
from linernotes.operators.rows import first_per_group, top_per_group
from linernotes.plans.lookups import join_bands, with_country_name
from linernotes.schemas import BAND_KEY


def summarise_discographies(bands: DataFrame, albums: DataFrame) -> DataFrame:
    """Aggregate release counts, first and last release years, and review statistics per band."""
    review = col("review")
    num_reviews = col("reviews")
    measures = {
        "full_length": col("album_type") == "Full-length",
        "year": col("year"),
        "reviews": review_count(review),
        "score": review_score(review),
    }
    band_stats = (
        albums.groupBy(*BAND_KEY, "album_url")
        .agg(
            *(min_by(value, "album_id").alias(name) for name, value in measures.items())
        )
        .groupBy(*BAND_KEY)
        .agg(
            count("*").alias("releases"),
            count_if("full_length").alias("full_lengths"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum(num_reviews).alias("review_count"),
            (F.sum(num_reviews * col("score")) / F.sum(num_reviews)).alias(
                "mean_score"
            ),
        )
    )
    return (
        bands.select("band_id", *BAND_KEY)
        .join(band_stats, BAND_KEY, "left")
        .drop(*BAND_KEY)
        .fillna(0, ["releases", "full_lengths", "review_count"])
    )


def top_rated_by_genre(
    albums: DataFrame, bands: DataFrame, tags: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each genre's ``top_n`` releases by score, breaking ties by higher review count."""
    review = col("review")
    reviewed = albums.withColumns(
        {"score": review_score(review), "review_count": review_count(review)}
    ).filter(review.isNotNull() & col("score").isNotNull())
    releases = first_per_group(
        _explode_albums_by_genre(reviewed, bands, tags),
        ["genre_name", "album_url"],
        ["album_id"],
    )
    sort_order = [desc("score"), desc("review_count"), "album_id"]
    return top_per_group(releases, ["genre_name"], sort_order, top_n).select(
        "genre_name", "rank", "album_id", "album_name", "score", "review_count"
    )


def compute_genre_trends(
    albums: DataFrame, bands: DataFrame, tags: DataFrame
) -> DataFrame:
    """Count releases per genre and year, with annual share, annual change and running total."""
    year, releases = col("year"), col("releases")
    counts = (
        _explode_albums_by_genre(albums.filter(year.isNotNull()), bands, tags)
        .groupingSets([["genre_name", "year"], ["year"]], "genre_name", "year")
        .agg(count_distinct("album_url").alias("releases"))
    )
    by_genre = Window.partitionBy("genre_name").orderBy(year.cast("long"))
    prev_year_releases = coalesce(
        F.sum(releases).over(by_genre.rangeBetween(-1, -1)), lit(0)
    )
    return (
        counts.withColumn(
            "share", releases / F.max(releases).over(Window.partitionBy("year"))
        )
        .filter(col("genre_name").isNotNull())
        .withColumn("change", releases - prev_year_releases)
        .withColumn("running_total", F.sum(releases).over(by_genre))
    )


def find_active_periods(albums: DataFrame, max_gap: int = 5) -> DataFrame:
    """Sessionise each band's releases into active periods, split at gaps over ``max_gap`` years.

    Releases are pre-aggregated to yearly counts before any window function runs. A release listed
    under several years carries its previous listing year, so it is counted only once per period.
    """
    year = col("year")
    band_id_col = "source_band_id"
    yearly_counts = (
        albums.filter(year.isNotNull())
        .groupBy(band_id_col, "album_url")
        .agg(sort_array(collect_set(year)).alias("years"))
        .select(band_id_col, "years", posexplode("years").alias("index", "year"))
        .groupBy(
            band_id_col, year, get("years", col("index") - 1).alias("listed_before")
        )
        .count()
    )
    by_band = Window.partitionBy(band_id_col).orderBy(year)
    gap = col("gap")
    is_period_start = gap.isNull() | (gap > max_gap)
    with_periods = yearly_counts.withColumn(
        "gap", year - lag(year).over(by_band)
    ).withColumns(
        {
            "period": count_if(is_period_start).over(by_band).cast("int"),
            "first_year": F.max(when(is_period_start, year)).over(by_band),
        }
    )
    already_counted = col("listed_before") >= col("first_year")
    return with_periods.groupBy(band_id_col, "period", "first_year").agg(
        F.max(year).alias("last_year"),
        F.sum(when(already_counted, 0).otherwise(col("count"))).alias("releases"),
        F.max(when(is_period_start, gap)).alias("gap_years"),
    )


def build_release_cube(
    albums: DataFrame, bands: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build a cube of distinct release and band counts by country, release type and decade.

    ``level`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which
    distinguishes subtotals from actual nulls.
    """
    band_countries = with_country_name(
        bands.select(*BAND_KEY, "band_id", "country_id"), countries
    )
    enriched_albums = join_bands(albums, band_countries, "band_id", "country_name")
    return distinct_count_cube(
        enriched_albums.withColumn("decade", decade(col("year"))),
        dimensions=["country_name", "album_type", "decade"],
        counted={"releases": "album_url", "bands": "band_id"},
    )


def _explode_albums_by_genre(
    albums: DataFrame, bands: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return one row per album and band genre, exploding the genre array only after the join."""
    band_genres = bands.join(genres_by_band(tags), "band_id")
    return join_bands(albums, band_genres, "genres").withColumn(
        "genre_name", explode("genres")
    )
