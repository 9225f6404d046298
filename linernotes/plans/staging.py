"""Load the three extracts into eight typed, validated staging tables with surrogate ids."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    inline_outer,
    isnull,
    monotonically_increasing_id,
    when,
)

from linernotes import schemas
from linernotes.functions.fields import parse_year
from linernotes.functions.genres import DEFAULT_RULES, GenreRules, parse_genre_tags
from linernotes.operators.joins import balanced_join
from linernotes.operators.numbering import (
    distinct_with_id,
    add_sequential_ids,
    write_numbered,
)
from linernotes.operators.rows import (
    Screened,
    empty_text_to_null,
    row_counts,
    screen,
    spread,
)
from linernotes.plans import audits, genre_pairs
from linernotes.session import run_concurrently
from linernotes.sources import csv
from linernotes.sources.scratch import materialize, scratch_scope
from linernotes.sources.store import Draft, Snapshot, TableStore

BAND_COLUMN_NAMES = {"name": "band_name", "status": "band_status", "url": "band_url"}


def staging_store(spark: SparkSession, root: str) -> TableStore:
    """Return the store at ``root`` for staging tables and their quarantine and key reports."""
    return TableStore(spark, root, schemas.STAGING_TABLES | schemas.STAGING_REPORTS)


def stage_catalog(
    bands_csv: Sequence[str],
    albums_csv: Sequence[str],
    tracks_csv: Sequence[str],
    store: TableStore,
    rules: GenreRules = DEFAULT_RULES,
    track_headers: Mapping[str, str] | None = None,
) -> Snapshot:
    """Atomically overwrite all staging tables from CSV files or directories.

    Also registers ``band_genres_vw``. Rows that violate a unique key are kept and reported in
    ``key_violations``. ``track_headers`` maps the headers of an external tracks file to our schema.
    """
    spark = store.spark

    def load_bands_csv() -> None:
        records = csv.read_extract(spark, bands_csv, csv.BANDS_CSV)
        staged = stage_bands(records.accepted)
        draft.replace_all(stg_bands=staged, bands_quarantine=records.rejected)
        derive_from_bands(draft, rules)

    def load_albums_csv() -> None:
        records = csv.read_extract(spark, albums_csv, csv.ALBUMS_CSV)
        staged = stage_albums(records.accepted)
        draft.replace_all(stg_albums=staged, albums_quarantine=records.rejected)

    def load_tracks_csv() -> None:
        # The largest table is parsed and written in one pass, so ids have gaps between partitions.
        records = csv.parse_extract(spark, tracks_csv, csv.TRACKS_CSV, track_headers)
        draft.replace_divided(
            ["stg_tracks", "tracks_quarantine"],
            records.withColumn("stg_track_id", monotonically_increasing_id()),
            when(isnull("reason"), "stg_tracks").otherwise("tracks_quarantine"),
        )

    with scratch_scope(), store.publish() as draft:
        run_concurrently(spark, load_bands_csv, load_albums_csv, load_tracks_csv)
        draft.replace("key_violations", audits.staging_key_violations(draft))
    band_genres_view(draft.read("stg_band_genres"), draft.read("stg_genres"))
    return draft


def staging_summary(staging: Snapshot) -> DataFrame:
    """Return the row count and number of duplicate keys for each staging table."""
    counts = row_counts(
        {name: staging.read(name) for name in schemas.STAGING_TABLES}, "table_name"
    )
    violations = staging.read("key_violations").groupBy("table_name")
    duplicates = violations.agg(count("*").alias("duplicate_keys"))
    return counts.join(duplicates, "table_name", "left").fillna(0)


def stage_bands(bands: DataFrame) -> DataFrame:
    """Deduplicate bands and apply staging column names. Distinct rows sharing an id are kept."""
    renamed = empty_text_to_null(bands).withColumnsRenamed(BAND_COLUMN_NAMES)
    return distinct_with_id(renamed, "stg_band_id")


def stage_albums(albums: DataFrame) -> DataFrame:
    """Deduplicate album rows and parse the year as a number where possible."""
    deduplicated = distinct_with_id(empty_text_to_null(albums), "stg_album_id")
    return deduplicated.withColumn("year", parse_year(col("year")))


def screen_tracks(tracks: DataFrame) -> Screened:
    """Quarantine tracks with no track number, matching the CSV reader's validation."""
    reason = when(col("track_number").isNull(), "no_track_number")
    return screen(empty_text_to_null(tracks), col("album_url"), reason)


def load_tracks(batches: Iterable[Screened], draft: Draft) -> None:
    """Overwrite ``stg_tracks`` with the given batches, continuing the id sequence across them.

    Duplicate rows are kept. Each batch's rejected rows are written to ``tracks_quarantine``.
    """
    draft.clear("stg_tracks", "tracks_quarantine")
    append = partial(draft.append, "stg_tracks")
    next_id = 0
    for batch in batches:
        next_id, _ = run_concurrently(
            draft.store.spark,
            partial(write_numbered, batch.accepted, "stg_track_id", next_id, append),
            partial(draft.append, "tracks_quarantine", batch.rejected),
        )


def country_names(bands: DataFrame) -> DataFrame:
    """Return the bands' distinct non-empty countries as ``country_name``."""
    bands_with_country = bands.filter(col("country") != "")
    return bands_with_country.select(col("country").alias("country_name")).distinct()


def stage_countries(bands: DataFrame) -> DataFrame:
    """Build the country dimension, with ids assigned from 0 in code point order."""
    return add_sequential_ids(country_names(bands), "stg_country_id", ["country_name"])


def tagged_descriptions(
    bands: DataFrame, rules: GenreRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``(genre, tags)``: each distinct genre description and its array of distinct tags."""
    # Materializing gives Spark the size, so it can broadcast a small set and not shuffle the bands.
    descriptions = spread(materialize(bands.select("genre").distinct()), "genre")
    return descriptions.withColumn("tags", parse_genre_tags(col("genre"), rules))


def tag_rows(tagged: DataFrame, *keys: str) -> DataFrame:
    """Explode ``tags`` to one ``(*keys, genre_name, phase_name)`` row per tag."""
    # With a plain inline, Spark adds an empty-array filter that re-evaluates all the rules.
    return tagged.select(*keys, inline_outer("tags")).filter(
        col("genre_name").isNotNull()
    )


def band_tags(
    bands: DataFrame, *keys: str, rules: GenreRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``(*keys, genre_name, phase_name)`` for each row's distinct genre tags.

    Descriptions are highly repetitive and the rules cost more per row than a join, so each
    distinct description is parsed once and joined back.
    """
    band_genres = bands.select(*keys, "genre")
    return tag_rows(
        balanced_join(band_genres, tagged_descriptions(bands, rules), ["genre"]), *keys
    )


def stage_genres(tags: DataFrame) -> DataFrame:
    """Build the genre dimension, with ids assigned from 0 in code point order."""
    return add_sequential_ids(
        tags.select("genre_name").distinct(), "stg_genre_id", ["genre_name"]
    )


def band_genres_view(stg_band_genres: DataFrame, stg_genres: DataFrame) -> DataFrame:
    """Return staged tags with their genre ids, registered as the temp view ``band_genres_vw``."""
    view = stg_band_genres.join(stg_genres, "genre_name").select(
        "stg_band_id", "stg_genre_id", "genre_name", "phase_name"
    )
    view.createOrReplaceTempView("band_genres_vw")
    return view


def derive_from_bands(
    draft: Draft, rules: GenreRules = DEFAULT_RULES, pairs: bool = True
) -> None:
    """Overwrite the country and genre tables. Later steps read them back to avoid recomputation."""
    spark = draft.store.spark
    bands = draft.read("stg_bands")

    def write_genre_tables() -> None:
        tags = band_tags(bands, "stg_band_id", rules=rules)
        draft.replace("stg_band_genres", distinct_with_id(tags, "stg_band_genre_id"))
        tags = draft.read("stg_band_genres")
        draft.replace("stg_genres", stage_genres(tags))
        if pairs:
            counts = genre_pairs.edge_counts(
                tags, "stg_band_id", draft.read("stg_genres")
            )
            run_concurrently(
                spark,
                lambda: draft.replace(
                    "stg_genre_combos", genre_pairs.combinations(counts)
                ),
                lambda: draft.replace(
                    "stg_genre_permutations", genre_pairs.permutations(counts)
                ),
            )

    run_concurrently(
        spark,
        lambda: draft.replace("stg_countries", stage_countries(bands)),
        write_genre_tables,
    )
