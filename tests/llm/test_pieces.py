"""Tests for lattice encoding and decoding against the SentencePiece library."""

import random
import struct
from itertools import product

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from linernotes.llm.corpus import PIECE_VOCABULARY, get_vocabulary_path
from linernotes.llm.lattice import segment_words
from linernotes.llm.piece_model import PieceModel
from linernotes.llm.pieces import decode_pieces, encode_pieces
from linernotes.llm.queries import piece_encoding
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text
from tests.support.frames import assert_rows, get_formatted_plan

UNIGRAM, BPE = 1, 2


@pytest.fixture(scope="module")
def model_path():
    return get_vocabulary_path(PIECE_VOCABULARY)


def write_model(path, model_type, scores):
    """Write a synthetic SentencePiece model as a hand-serialised protobuf and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        encode_field(
            1, encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        )
        for piece, score in scores.items()
    ]
    unk_piece = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    path.write_bytes(
        b"".join(
            [
                unk_piece,
                *pieces,
                encode_field(2, bytes([0x18, model_type])),
                encode_field(3, b""),
            ]
        )
    )
    return str(path)


def assert_matches_sentencepiece(spark, path, texts, form=list):
    processor = SentencePieceProcessor(model_file=path)
    expected = [processor.encode(text or "") for text in texts]
    encoded_df = encode_pieces(documents(spark, texts), path)
    rows = collect_sorted(
        encoded_df.withColumn("decoded", decode_pieces(col("ids"), path))
    )
    assert [form(row.ids) for row in rows] == [form(ids) for ids in expected]
    assert [row.decoded for row in rows] == [processor.decode(ids) for ids in expected]


def test_edge_case_and_long_texts_match_sentencepiece(spark, model_path):
    char_runs = [
        char * count for char in "a =-*" for count in (2, 3, 7, 17, 33, 63, 64, 65, 500)
    ]
    pieces = [piece.replace("▁", " ") for piece in PieceModel.read(model_path).ids()]
    random_texts = [generate_text(seed, 30, syllables=pieces) for seed in range(500)]
    long_texts = [generate_text(0, 100_000), "ab" * 100_000]
    assert_matches_sentencepiece(
        spark,
        model_path,
        [*EDGE_CASE_TEXTS, "<s>▁x", *char_runs, *random_texts, *long_texts],
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_models_with_arbitrary_scores_and_unknown_characters(spark, tmp_path, kind):
    rng = random.Random(kind)
    multichar_pieces = [
        "".join(chars) for n in range(2, 6) for chars in product("abc", repeat=n)
    ]
    pieces = ["▁", "a", "b", "c", "▁a", "▁ab", *rng.sample(multichar_pieces, 200)]
    # Using few distinct BPE scores produces many ties, and merges that outrank their prerequisites.
    scores = {
        piece: -rng.randint(1, 9) if kind == BPE else -9 * rng.random()
        for piece in pieces
    }
    texts = ["".join(rng.choices("abc z", [9, 9, 9, 1, 1], k=40)) for _ in range(400)]
    texts += [
        "".join(rng.choices("abc", k=length)) for length in (62, 63, 64, 65, 128, 700)
    ]
    path = write_model(tmp_path / "own.model", kind, scores)
    # Ignore order for unigram models, where permutations of the same pieces score identically.
    assert_matches_sentencepiece(
        spark, path, texts, form=sorted if kind == UNIGRAM else list
    )


def test_pieces_at_or_above_chunk_length(spark, tmp_path):
    scores = {"▁": -99} | {
        "a" * length: -length for length in (1, 2, 4, 8, 16, 32, 64, 96)
    }
    texts = ["a" * length for length in (63, 64, 65, 96, 97, 129, 1000)]
    assert_matches_sentencepiece(
        spark, write_model(tmp_path / "long.model", BPE, scores), texts
    )


def test_unigram_tie_break_prefers_longest_final_piece(spark, tmp_path):
    scores = {"▁": -1, "a": -2, "b": -2, "c": -2, "ab": -1, "bc": -1}
    path = write_model(tmp_path / "tied.model", UNIGRAM, scores)
    assert encode_pieces(documents(spark, ["abc"]), path).first().ids == [1, 5, 4]


def test_splitting_long_words_preserves_segmentation(spark, model_path):
    dna_sequence = "".join(random.Random(1).choices("ACGT", k=300))
    words = [dna_sequence, "▁" * 257, "🎸" * 200, "🎸" * 200 + "the", "short"]
    df = spark.createDataFrame(zip(words), "word string")
    model = PieceModel.read(model_path)
    assert_rows(segment_words(df, model, 128), segment_words(df, model).collect())


def test_preserves_extra_columns_and_duplicate_rows(spark, model_path):
    schema = "doc_id long, text string, ids string, row int, block int, `a.b` int"
    df = spark.createDataFrame([(None, "the", "old", 1, None, 3)] * 2, schema)
    assert [tuple(row) for row in encode_pieces(df, model_path).collect()] == [
        (None, 1, None, 3, [272])
    ] * 2
    assert encode_pieces(df.select("text"), model_path, decoded=True).first() == (
        [272],
        "the",
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_encoding_handles_empty_and_null_input(spark, model_path, texts):
    assert_matches_sentencepiece(spark, model_path, texts)


def test_decoding_skips_invalid_and_control_ids(spark, model_path):
    rows = [(None,), ([1, -5, 272, None, 99_999, 272, 2],)]
    df = spark.createDataFrame(rows, "ids array<int>")
    decoded = df.select(decode_pieces(col("ids"), model_path)).collect()
    assert [row[0] for row in decoded] == ["", "the the"]


def test_lattice_avoids_python_udfs_and_edge_shuffle(spark, model_path):
    words_df = spark.createDataFrame([("▁lattice",)], "word string")
    plan = get_formatted_plan(segment_words(words_df, PieceModel.read(model_path)))
    assert "EvalPython" not in plan and "aggregate(" in plan
    assert plan.count("hashpartitioning") == 1


def test_sample_corpus_matches_sentencepiece(
    spark, corpus_dir, corpus_texts, model_path
):
    rows = collect_sorted(piece_encoding(spark, corpus_dir))
    processor = SentencePieceProcessor(model_file=model_path)
    assert [row.ids for row in rows] == processor.encode(corpus_texts)
    assert all(row.round_trip for row in rows)
