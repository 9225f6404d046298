"""Tests that each corpus pipeline stage is applied and clean documents pass through unchanged."""

import random
import string

import pytest
from pyspark.sql.functions import raise_error
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from linernotes.llm.corpus import PIECE_VOCABULARY, get_vocabulary_path
from tests.llm.support import generate_text
from tests.support.frames import assert_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key int, matches int"


def write_corpus(spark, directory, rows, benchmark_texts):
    rows = [(*row, None, len(row[1] or ""), 1, 2) for row in rows]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{directory}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [*enumerate(benchmark_texts)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{directory}/benchmark.parquet")


def failing_stage(spark, docs, sf_dir):
    return docs.withColumn("text", raise_error("stopped").cast("string"))


def test_resumes_after_failure_and_applies_every_stage(spark, tmp_path, monkeypatch):
    clean_text, benchmark_text, other_text, prefix = (
        generate_text(seed, 80) for seed in range(4)
    )
    cyrillic_text = generate_text(5, 80, syllables=("да", "ру", "ко"))
    long_text = generate_text(6, 50_000)
    rows = [
        *[(1, clean_text, "aa")] * 2,
        (2, f"{clean_text} kalo", "aa"),
        (3, None, "aa"),
        (4, "1234 ???", "aa"),
        (5, f"{prefix} {benchmark_text}", "aa"),
        # The password is made up for the test.
        (6, f"{other_text} password = hunter2hunter2", None),
        (7, cyrillic_text, "bb"),
        (None, long_text, "aa"),
    ]
    write_corpus(spark, tmp_path, rows, [benchmark_text])
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    source_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stages = [spark.read.parquet(f"{tmp_path}/out/{name}/*") for name, _ in stages]
    assert [stage_df.count() for stage_df in stages] == [7, 5, 4, 4, 4]
    assert all(stage_df.dtypes == source_df.dtypes for stage_df in stages[:-1])
    processor = SentencePieceProcessor(model_file=get_vocabulary_path(PIECE_VOCABULARY))
    expected_texts = {
        1: clean_text,
        6: f"{other_text} password = [SECRET]",
        7: cyrillic_text,
        None: long_text,
    }
    assert_rows(
        result_df.select("doc_id", "n_chars", "ids"),
        [
            (doc_id, len(text), processor.encode(text))
            for doc_id, text in expected_texts.items()
        ],
    )


def test_language_filter_keeps_texts_with_letters_when_unlabelled(spark):
    docs = spark.createDataFrame(
        [("kalo", None), ("42", None)], "text string, lang string"
    )
    assert_rows(corpus_pipeline.keep_known_languages(spark, docs, ""), [("kalo", None)])


def test_language_filter_drops_texts_in_unseen_scripts(spark):
    known = [(generate_text(seed, 20), "aa") for seed in range(5)]
    unknown = [("λόγος και πράξη", None), ("日本語の本", None)]
    docs = spark.createDataFrame(known + unknown, "text string, lang string")
    assert_rows(corpus_pipeline.keep_known_languages(spark, docs, ""), known)


def test_language_filter_maintains_recall_with_many_languages(spark):
    rng = random.Random(1)
    rows = [("λόγος και πράξη", None)]
    for language in range(40):
        syllables = [
            "".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(30)
        ]
        rows += [
            (generate_text(n, 12, syllables=syllables), f"l{language}")
            for n in range(25)
        ]
    docs = spark.createDataFrame(rows, "text string, lang string")
    retained_rows = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert len(retained_rows) >= 990 and all(row.lang for row in retained_rows)


def test_redaction_adds_no_columns_and_encoding_overwrites_output_columns(spark):
    docs = spark.createDataFrame(
        [("the", "a", "b")], "text string, ids string, n_tokens string"
    )
    assert corpus_pipeline.redact_secrets(spark, docs, "").columns == docs.columns
    assert corpus_pipeline.encode(spark, docs, "").first().asDict() == {
        "ids": [272],
        "n_tokens": 1,
    }


def test_handles_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
