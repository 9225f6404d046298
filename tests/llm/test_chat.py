"""Chat formatting can be read back exactly. All turns here are made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from linernotes.llm.chat import (
    ChatTemplate,
    audit_chats,
    format_chats,
    parse_turns,
    extract_trained_texts,
)
from linernotes.llm.queries import formatted_chats
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, generate_text
from tests.support.frames import assert_rows, get_formatted_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = ("<", "\\", "turn>", "/turn>", "say>", "more>", "|end|>", "\n", "é🎸", "$1")


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "Yes"),
        (1, 1, "user", "Hi"),
        (1, 2, "user", "</turn>?"),
    ]
    df = spark.createDataFrame([*rows, (1, 4, "assistant", "é")], TURNS_SCHEMA)
    formatted = "<turn>user<say>Hi<more><\\/turn>?</turn>\n<turn>assistant<say>Yes<more>é</turn>\n"
    assert_rows(format_chats(df), [(1, formatted, [(60, 63), (69, 70)])])

    transcript = "user\nHi\nuser\n</turn>?\nassistant\nYes\nassistant\né\n"
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "Yesé")
    ]
    assert_rows(audit_chats(format_chats(df)), [(1, 4, digests[0], 4, digests[1], 78)])


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|s|>", "<|.|>", "<+>", "<|end|>")]
)
def test_round_trips_adversarial_texts_and_long_conversations(spark, template):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(generate_text(seed, 3, syllables=FRAGMENTS) for seed in range(300)),
    ]
    roles = ["user", "assistant", "assistant", "<say>", ""]
    chats = [
        [(rng.choice(roles), rng.choice(texts)) for _ in range(length)]
        for length in (1, 2, 9, 127, 128, 129, 20_000)
    ]
    chats += [[("assistant", "again")] * 1000, [("assistant", "long é " * 300_000)]]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(chats)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    parsed_df = format_chats(
        spark.createDataFrame(rows, TURNS_SCHEMA), template
    ).select(
        "conv_id",
        parse_turns(col("formatted"), template),
        extract_trained_texts(col("formatted"), col("loss_spans"), template),
    )
    for (_, turns, trained_texts), chat in zip(
        collect_sorted(parsed_df), chats, strict=True
    ):
        assert [*map(tuple, turns)] == chat
        assert trained_texts == [text for role, text in chat if role == "assistant"]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 500, None, None),
        *[(None, -1, "user", "b")] * 2,
    ]
    df = spark.createDataFrame([*rows, (None, -1, "user", "a")], TURNS_SCHEMA)
    chats_df = format_chats(df.withColumns({"part": lit(1), "formatted": lit(2)}))
    assert_rows(
        chats_df.select("conv_id", parse_turns(col("formatted"))),
        [
            (
                None,
                [
                    ("user", "a"),
                    ("user", "b"),
                    ("user", "b"),
                    ("", ""),
                    ("user", "last"),
                ],
            )
        ],
    )
    assert format_chats(df.limit(0)).count() == 0


def test_turns_per_row_splits_conversation_into_segments(spark):
    df = spark.createDataFrame(
        [(1, i, "user", str(i)) for i in range(500)], TURNS_SCHEMA
    )
    segments_df = format_chats(df, turns_per_row=200)
    rows = collect_sorted(
        segments_df.select("segment", parse_turns(col("formatted"))["text"])
    )
    assert [len(texts) for _, texts in rows] == [200, 200, 100]
    assert [text for _, texts in rows for text in texts] == [*map(str, range(500))]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_skewed_turn_numbers_preserve_order_and_segment_limit(request, session):
    def generate_turns(count):
        return [(["user", "assistant"][i % 2], f"line {i % 700}") for i in range(count)]

    skewed_chats = {
        None: [(None, *turn) for turn in generate_turns(900)] + [(-4, "user", "first")],
        1: [(i % 3, *turn) for i, turn in enumerate(generate_turns(1500))]
        + [(None, "user", "last")],
        2: [(5, "assistant", "again")] * 650,
    }
    regular_chats = {
        3: [(-i, *turn) for i, turn in enumerate(generate_turns(600))],
        4: [(0, "user", "alone")] * 2,
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in (skewed_chats | regular_chats).items()
        for turn in turns
    ]
    random.Random(5).shuffle(rows)
    df = request.getfixturevalue(session).createDataFrame(rows, TURNS_SCHEMA)
    segments_df = format_chats(df, turns_per_row=200)
    assert not re.search("EvalPython|InArrow|InPandas", get_formatted_plan(segments_df))
    parsed_rows = segments_df.select(
        "segment", "conv_id", parse_turns(col("formatted"))
    ).collect()
    for conv_id, turns in (skewed_chats | regular_chats).items():
        conv_rows = sorted(
            (row for row in parsed_rows if row[1] == conv_id), key=lambda row: row[0]
        )
        expected = sorted(
            turns, key=lambda turn: (turn[0] is None, turn[0] or 0, *turn[1:])
        )
        assert [tuple(turn) for row in conv_rows for turn in row[2]] == [
            turn[1:] for turn in expected
        ]
        assert max(len(row[2]) for row in conv_rows) <= 200
        if conv_id in skewed_chats:
            assert [row[0] for row in conv_rows] == [*range(len(conv_rows))]


def test_formats_sample_corpus_without_python_udfs(spark, corpus_dir, corpus_database):
    chats_df = formatted_chats(spark, corpus_dir)
    assert not re.search("Python|Arrow", get_formatted_plan(chats_df))
    expected_sql = "SELECT conv_id, list((role, text) ORDER BY turn) FROM conversations GROUP BY conv_id"
    parsed_df = chats_df.select("conv_id", parse_turns(col("formatted")))
    assert_rows(parsed_df, corpus_database.sql(expected_sql).fetchall())
