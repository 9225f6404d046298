"""Five-stage pipeline from raw documents to token ids, with Parquet output between stages.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input columns, whatever their names. Every stage processes texts of any
length without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from linernotes.llm.corpus import (
    PIECE_VOCABULARY,
    read_corpus_table,
    get_vocabulary_path,
)
from linernotes.llm.decontamination import decontaminate
from linernotes.llm.jaccard import drop_near_duplicates
from linernotes.llm.language import UNDETERMINED, fit_languages
from linernotes.llm.pieces import encode_pieces
from linernotes.llm.secret_scan import find_secrets, redact
from linernotes.sources.scratch import new_folder, scratch_scope
from linernotes.sources.store import TableStore

# A tie between two languages scores 0.5, and valid bilingual texts score only slightly higher.
MIN_LANGUAGE_SCORE = 0.505


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    min_score: float = MIN_LANGUAGE_SCORE,
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has no dominant language.

    The model is trained on the documents' ``lang`` labels. If none are labelled, every text
    containing a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = model.predict(col("text"))
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows are kept once and null ids sort last. Null or empty texts never match other
    documents.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, exactly or within a few edits.

    Items shorter than five words are ignored. Null and empty texts are kept, and duplicate rows
    are either all kept or all dropped.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` if the column exists.

    All rows are preserved, including duplicates, and null texts remain null.
    """
    redacted = docs.withColumn("text", redact(col("text"), find_secrets(col("text"))))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids`` and add the token count as ``n_tokens``.

    Existing columns with those names are overwritten. All rows are preserved, and null or empty
    texts produce no ids.
    """
    encoded = encode_pieces(docs, get_vocabulary_path(PIECE_VOCABULARY))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final result.

    Each stage's result is published under ``output``, by default in the shared directory. A rerun
    with the same input and output resumes after the last completed stage.
    """
    output = output or new_folder(spark, "corpus")
    snapshot = TableStore(spark, output, {}).current()
    completed_stages = (
        snapshot.notes["stages"] if snapshot.notes.get("input") == sf_dir else 0
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        if stage_number > completed_stages:
            with scratch_scope():
                result = stage(spark, docs, sf_dir)
                with TableStore(
                    spark, output, {name: result.schema}
                ).publish() as snapshot:
                    snapshot.replace(name, result)
                    snapshot.notes |= {"input": sf_dir, "stages": stage_number}
        docs = spark.read.parquet(*snapshot.paths(name))
    return docs
