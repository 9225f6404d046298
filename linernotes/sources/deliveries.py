"""Parse extract files delivered as text, with one complete CSV file per ``csv_files`` row.

Deliveries come from external sources, so integers must be plain digits, and column order may vary
between tracks files. Small files are parsed without a shuffle; the records of large files are
repartitioned to balance the work across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    col,
    collect_set,
    count,
    from_csv,
    get,
    isnull,
    lit,
    ltrim,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    when,
)

from linernotes import schemas
from linernotes.functions.expressions import let
from linernotes.functions.fields import parse_id, parse_track_number
from linernotes.operators.rows import Screened, quarantine_columns, spread, union_all
from linernotes.sources.csv import (
    DIALECT,
    LAYOUTS,
    CORRUPT_RECORD_COLUMN,
    CsvLayout,
    text_schema,
)
from linernotes.sources.scratch import materialize

LARGE_FILE_BYTES = 4 * 2**20

# A record is a sequence of fields ending at an unquoted line break. Blank lines are skipped.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\r?\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\ufeff"

_PARSERS = {schemas.LONG: parse_id, schemas.INT: parse_track_number}


def parse_deliveries(csv_files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the files of one type into one row per record, with ``file_id`` and typed columns.

    Invalid records also populate the quarantine columns, which preserve the raw record text.
    """
    columns = {}
    for index, field in enumerate(layout.schema):
        text = get("fields", col("places")[index])
        columns[field.name] = (
            _PARSERS[field.dataType](text) if field.dataType in _PARSERS else text
        )
    reason = when(isnull("places"), "bad_header").when(isnull("fields"), "field_count")
    for name in layout.integer_columns:
        reason = reason.when(isnull(name), f"bad_{name}")
    error_cols = quarantine_columns(col("file_id"), reason, col("record"))
    return (
        _split_records(csv_files, layout)
        .withColumns(columns)
        .select("file_id", *columns, *error_cols)
    )


def read_deliveries(csv_files: DataFrame, layout: CsvLayout) -> Screened:
    """Parse the files of one type once and split the result into valid and invalid records."""
    return Screened.split(materialize(parse_deliveries(csv_files, layout)))


def delivery_report(csv_files: DataFrame) -> DataFrame:
    """Return the record count, rejected count and distinct rejection reasons for each file."""
    counts_df = (
        union_all(parse_deliveries(csv_files, layout) for layout in LAYOUTS)
        .groupBy("file_id")
        .agg(
            count("*").alias("records"),
            count("reason").alias("rejected"),
            array_join(sort_array(collect_set("reason")), ", ").alias("reasons"),
        )
    )
    report_df = csv_files.select("file_id", "kind").join(counts_df, "file_id", "left")
    return report_df.fillna({"records": 0, "rejected": 0, "reasons": ""})


def _split_records(csv_files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each non-header ``record`` with its ``fields`` and column positions (``places``)."""
    text = ltrim(col("content"), lit(_BYTE_ORDER_MARK))
    records = regexp_extract_all(text, lit(_RECORD_PATTERN), 0)

    def explode_records(files_df: DataFrame) -> DataFrame:
        return (
            files_df.filter(col("kind") == layout.kind)
            .withColumn(
                "places",
                _column_positions(regexp_extract(text, _RECORD_PATTERN, 0), layout),
            )
            .select("file_id", "places", posexplode(records).alias("index", "record"))
            .filter(col("index") > 0)
        )

    is_large = octet_length("content") > LARGE_FILE_BYTES
    repartitioned_df = spread(
        explode_records(csv_files.filter(is_large)), "file_id", "index"
    )
    records_df = explode_records(csv_files.filter(~is_large)).union(repartitioned_df)
    return records_df.withColumn("fields", _parse_fields(col("record"), layout))


def _column_positions(header: Column, layout: CsvLayout) -> Column:
    """Return each column's position in a file, or null if the header does not match the layout."""
    names = layout.schema.names
    if not layout.by_header:
        return lit(list(range(len(names))))

    def find_positions(header_names: Column) -> Column:
        positions = array(
            *(array_position(header_names, name).cast("int") - 1 for name in names)
        )
        return when(array_min(positions) >= 0, positions)

    return let(_parse_fields(header, layout), find_positions)


def _parse_fields(record: Column, layout: CsvLayout) -> Column:
    """Return a record's unquoted fields in file order, or null if the field count is wrong."""
    names = layout.schema.names
    options = {**DIALECT, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    return let(
        from_csv(record, text_schema(names).simpleString(), options),
        lambda row: when(
            row[CORRUPT_RECORD_COLUMN].isNull(), array(*(row[name] for name in names))
        ),
    )
