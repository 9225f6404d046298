"""Tests for token counts against the tokenizer libraries, and for cache lookups and appends."""

import pytest
from pyspark.sql.functions import lit, lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linernotes import cli
from linernotes.llm import queries
from linernotes.llm.columns import text_digest
from linernotes.llm.corpus import (
    COUNTING_VOCABULARY,
    PIECE_VOCABULARY,
    get_vocabulary_path,
)
from linernotes.llm.token_counts import TokenCountCache, TokenizerFile, count_tokens
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
)
from tests.support.frames import assert_rows

FRAGMENTS = (" ", "  ", "\n", "it", "'s", "'", "<|endoftext|>", "é", "1", "!", " ", " ")


def make_reference_counter(name):
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    processor = SentencePieceProcessor(model_file=get_vocabulary_path(name))
    return lambda text: len(processor.encode(text))


@pytest.mark.parametrize(
    "name", [COUNTING_VOCABULARY, "word_bpe_49k.json", PIECE_VOCABULARY]
)
def test_edge_case_counts_match_reference_tokenizer(
    spark, tmp_path, no_broadcast, name
):
    random_texts = [generate_text(seed, 8, syllables=FRAGMENTS) for seed in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(0, 40_000),
    ]
    df = documents(spark, texts).withColumns({"digest": lit(1), "n_tokens": lit("old")})
    reference_counter = make_reference_counter(name)
    assert_rows(
        count_tokens(df, get_vocabulary_path(name), str(tmp_path)),
        [
            (i, len((text or "").encode()), reference_counter(text or ""))
            for i, text in enumerate(texts)
        ],
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    path = get_vocabulary_path(COUNTING_VOCABULARY)
    cache = TokenCountCache(spark, str(tmp_path), TokenizerFile.read(path))
    # Seed the cache with a wrong count, stored twice, to verify that hits are not re-encoded.
    entry = [
        text_digest(lit("known")).alias("digest"),
        lit(99).cast("long").alias("n_tokens"),
    ]
    cache.append(spark.range(2).select(*entry))
    df = spark.createDataFrame(
        [(1, "known"), (2, "new"), (2, "new"), (None, "new")], DOCUMENTS_SCHEMA
    )
    for _ in range(2):
        counts_df = count_tokens(df, path, str(tmp_path))
        assert_rows(counts_df, [(1, 5, 99), (2, 3, 1), (2, 3, 1), (None, 3, 1)])
        assert cache.entries().count() == 3

    other_vocab_df = count_tokens(
        df, get_vocabulary_path(PIECE_VOCABULARY), str(tmp_path)
    )
    assert other_vocab_df.filter("doc_id = 1").first().n_tokens == 1
    lowercased_df = count_tokens(
        documents(spark, ["KNOWN"]), path, str(tmp_path), normalise=lower
    )
    assert lowercased_df.first().n_tokens == 99


def test_handles_empty_input(spark, tmp_path):
    path = get_vocabulary_path(COUNTING_VOCABULARY)
    assert count_tokens(documents(spark, []), path, str(tmp_path)).count() == 0


def test_cli_counts_tokens_in_sample_corpus(spark, corpus_dir, corpus_texts, tmp_path):
    cli.main(["token_counts", corpus_dir, "--save", f"{tmp_path}/counts"], queries)
    counts = map(make_reference_counter(COUNTING_VOCABULARY), corpus_texts)
    assert [
        row[2:] for row in collect_sorted(spark.read.parquet(f"{tmp_path}/counts"))
    ] == [(count, count > 512) for count in counts]
