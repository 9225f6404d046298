"""Input locations and document fold assignment for the corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from linernotes.sources.tables import table_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def get_vocabulary_path(name: str) -> str:
    """Resolve a tokenizer file's path using the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, of: int) -> Column:
    """Return a ``held_out`` flag: true if ``crc32(doc_id) % of == fold``, false for a null id."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
