"""Read and write the band, album and track extracts as CSV.

The dialect is RFC 4180: quoted fields may contain commas, line breaks and doubled quotes, and
backslash is not an escape character. Whitespace is not trimmed. Only an empty field is null, so
``N/A`` is a valid band name. Band and album columns are mapped by position and track columns by
header name. The line separator is detected from a file's first line, and is normalized to a line
feed inside quoted fields.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, struct, to_json, when
from pyspark.sql.types import StructType

from linernotes import schemas
from linernotes.operators.rows import Screened, empty_table, quarantine_columns
from linernotes.sources.scratch import materialize
from linernotes.sources.store import PARQUET, FileFormat, TableStore

DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so cap the number of records per file.
CSV = FileFormat(
    "csv",
    {**DIALECT, "header": "true", "multiLine": "true", "maxRecordsPerFile": "1000000"},
)
# Same format, but preserves empty strings on read: Spark converts only nullValue to null.
EXACT_CSV = FileFormat("csv", CSV.options, {"nullValue": "\uffff\0null"})

# Spark stores the raw record in this column if it has too few or too many fields.
CORRUPT_RECORD_COLUMN = "_misshapen"


@dataclass(frozen=True)
class CsvLayout:
    """The column layout of one type of extract file."""

    kind: str
    schema: StructType
    by_header: bool = False

    @property
    def integer_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType != schemas.TEXT]


BANDS_CSV = CsvLayout("bands", schemas.BAND_ROWS)
ALBUMS_CSV = CsvLayout("albums", schemas.ALBUM_ROWS)
TRACKS_CSV = CsvLayout("tracks", schemas.TRACK_ROWS, by_header=True)
LAYOUTS = (BANDS_CSV, ALBUMS_CSV, TRACKS_CSV)


def extract_store(spark: SparkSession, root: str) -> TableStore:
    """Return the store under ``root`` for the extracts (CSV) and the crawl state (Parquet).

    The ``failed_albums`` table is read back and merged on every run, so it must round-trip exactly.
    """
    formats = dict.fromkeys(schemas.CRAWL_STATE_TABLES, PARQUET) | {
        "failed_albums": EXACT_CSV
    }
    return TableStore(
        spark, root, schemas.EXTRACT_TABLES | schemas.CRAWL_STATE_TABLES, CSV, formats
    )


def read_extract(
    spark: SparkSession,
    paths: Sequence[str],
    layout: CsvLayout,
    column_mapping: Mapping[str, str] | None = None,
) -> Screened:
    """Materialize the result of ``parse_extract`` and split it into valid and invalid records."""
    return Screened.split(
        materialize(parse_extract(spark, paths, layout, column_mapping))
    )


def parse_extract(
    spark: SparkSession,
    paths: Sequence[str],
    layout: CsvLayout,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse CSV files or directories, populating the quarantine columns for invalid records.

    A record is invalid if it has the wrong field count, or a missing or malformed integer. Files
    mapped by header must share the same header; ``column_mapping`` maps its names to the schema's.
    """
    raw_df = _read_text_columns(spark, list(paths), layout, column_mapping or {})
    typed_cols = {
        field.name: col(field.name).try_cast(field.dataType) for field in layout.schema
    }
    reason = when(col(CORRUPT_RECORD_COLUMN).isNotNull(), "field_count")
    for name in layout.integer_columns:
        reason = reason.when(isnull(name), f"no_{name}").when(
            typed_cols[name].isNull(), f"bad_{name}"
        )
    record = coalesce(CORRUPT_RECORD_COLUMN, to_json(struct(*typed_cols)))
    return raw_df.select(
        *(column.alias(name) for name, column in typed_cols.items()),
        *quarantine_columns(col("file"), reason, record),
    )


def _read_text_columns(
    spark: SparkSession,
    paths: list[str],
    layout: CsvLayout,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Read the layout's columns as strings, with each record's source path in ``file``."""
    options = {**CSV.options, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    header = names = layout.schema.names
    if not paths:
        return empty_table(spark, text_schema([*names, "file"]))
    if layout.by_header:
        header = spark.read.options(**options).csv(paths).columns
        names = [column_mapping.get(name, name) for name in header]
        if sorted(names) != sorted(layout.schema.names):
            raise ValueError(
                f"a {layout.kind} header must name {layout.schema.names}: {header}"
            )
    raw_df = spark.read.options(**options, enforceSchema=not layout.by_header).csv(
        paths, text_schema(header)
    )
    return raw_df.select("*", "_metadata.file_path").toDF(
        *names, CORRUPT_RECORD_COLUMN, "file"
    )


def text_schema(names: Sequence[str]) -> StructType:
    """Build an all-string schema from the given columns plus the corrupt record column."""
    return schemas.table(**dict.fromkeys([*names, CORRUPT_RECORD_COLUMN], schemas.TEXT))
