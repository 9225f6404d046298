"""Tests for stratified sharding against a global sort in pure Python."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import (
    col,
    create_map,
    floor,
    lit,
    spark_partition_id,
    sqrt,
    when,
)

from linernotes.llm.queries import training_shards
from linernotes.llm.sharding import assign_shards, summarise_shard_mixture, write_shards
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support.frames import assert_rows, get_formatted_plan, settings

ROWS_SCHEMA = "doc_id long, text string, source string"


def seeded_hash(seed, content):
    """Reproduce Spark's ``xxhash64`` of the seed and one value."""
    seed_hash = xxhash.xxh64_intdigest(seed.to_bytes(8, "little"), 42)
    return int.from_bytes(xxhash.xxh64_digest(content, seed_hash), "big", signed=True)


def expected_shard_assignments(rows, num_shards, seed):
    """Return the expected ``(doc_id, shard, slot)`` tuples using a global sort of all rows."""
    strata = defaultdict(list)
    for doc_id, _, source in rows:
        strata["" if source is None else f"={source}"].append(doc_id)
    sort_keys = []
    for stratum, ids in strata.items():
        ids.sort(
            key=lambda row_id: seeded_hash(
                seed, row_id.to_bytes(8, "little", signed=True)
            )
        )
        offset = seeded_hash(seed, stratum.encode()) % 2**20 / 2**20
        sort_keys += [
            ((rank + offset) / len(ids), stratum, row_id)
            for rank, row_id in enumerate(ids)
        ]
    shard_sizes, assignments = Counter(), []
    for position, (*_, doc_id) in enumerate(sorted(sort_keys)):
        shard = position * num_shards // len(rows)
        assignments.append((doc_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    return assignments


def generate_skewed_rows(count):
    """Generate rows skewed by source: 50% web, 20% books, and 10% each empty, null and unique."""
    sources = ["web"] * 5 + ["books", "books", "", None]
    return [
        (n * 7 - 50, f"text {n}", [*sources, f"site{n}"][n % 10]) for n in range(count)
    ]


def assert_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize(
    ("shards", "seed", "tasks"), [(16, 0, "8"), (7, 3, "29"), (1, 1, "1")]
)
def test_assignments_match_global_sort(spark, shards, seed, tasks):
    rows = generate_skewed_rows(2003)
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        sharded_df = assign_shards(
            spark.createDataFrame(rows, ROWS_SCHEMA), shards, seed
        )
        assert_rows(
            sharded_df.select("doc_id", "shard", "slot"),
            expected_shard_assignments(rows, shards, seed),
        )


def test_assignments_are_unchanged_with_broadcast_disabled(spark, no_broadcast):
    rows = generate_skewed_rows(500)
    sharded_df = assign_shards(
        spark.createDataFrame(rows[::-1], ROWS_SCHEMA).repartition(3)
    )
    assert_rows(
        sharded_df.select("doc_id", "shard", "slot"),
        expected_shard_assignments(rows, 16, 0),
    )


def test_every_shard_preserves_source_distribution(spark):
    source = when(col("id") % 3 == 0, -1).otherwise(floor(sqrt(col("id") % 100)))
    df = spark.range(9000).select(col("id").alias("doc_id"), source.alias("source"))
    mixture = summarise_shard_mixture(assign_shards(df)).collect()
    assert len(mixture) == 16 * 11 and sum(row.row_count for row in mixture) == 9000
    assert max(abs(row.row_count - row.expected) for row in mixture) < 2


def test_writes_documents_in_slot_order(spark, corpus_dir, corpus_database, tmp_path):
    manifest = training_shards(spark, corpus_dir, str(tmp_path), shards=3).collect()
    assert_balanced_and_contiguous(manifest, 3)
    written_docs = []
    for shard in range(3):
        files = sorted(Path(tmp_path).glob(f"shards/*/shard={shard}/*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) > 1 and [row["slot"] for row in rows] == list(
            range(len(rows))
        )
        written_docs += [(row["doc_id"], row["text"]) for row in rows]
    documents = corpus_database.sql(
        "SELECT doc_id, text FROM documents ORDER BY 1"
    ).fetchall()
    assert sorted(written_docs) == documents
    sizes = {doc_id: len(text.encode()) + 1 for doc_id, text in documents}
    assert {row.doc_id: row.size for row in manifest} == sizes


def test_plan_has_one_shuffle_and_no_python_udfs(spark, corpus_dir):
    plan = get_formatted_plan(
        assign_shards(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert plan.count(") Exchange") == 1
    assert not any(name in plan for name in ("Python", "Arrow", "SinglePartition"))


def test_edge_case_and_duplicate_rows_get_unique_slots_in_balanced_partitions(spark):
    rows = [
        (n, text, None) for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [(1, "copy", "web")] * 400 + [
        (None, f"no id {n}", "web") for n in range(60)
    ]
    results = []
    for input_rows in (rows, rows[::-1]):
        sharded_df = assign_shards(spark.createDataFrame(input_rows, ROWS_SCHEMA), 5)
        results.append(
            Counter(sharded_df.withColumn("task", spark_partition_id()).collect())
        )
    assert results[0] == results[1]
    assert Counter(row[:3] for row in results[0]) == Counter(rows)
    assert_balanced_and_contiguous(results[0], 5)
    assert max(Counter(row.task for row in results[0]).values()) <= len(rows) / 8 + 2


def test_conflicting_columns_are_preserved_or_overwritten(spark):
    names = ["row", "draw", "stratum", "rank", "position", "size", "shard", "slot"]
    df = spark.createDataFrame(generate_skewed_rows(3), ROWS_SCHEMA).withColumns(
        dict.fromkeys(names, lit("x"))
    )
    sharded_df = assign_shards(df.withColumn("tags", create_map(lit("a"), lit(1))))
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "source",
        *names[:-2],
        "tags",
        "shard",
        "slot",
    ]
    assert_rows(sharded_df.select(*names[:-2], "slot"), [(*"xxxxxx", 0)] * 3)


def test_handles_empty_input_and_rejects_zero_shards(spark, tmp_path):
    sharded_df = assign_shards(spark.createDataFrame([], ROWS_SCHEMA))
    assert write_shards(sharded_df, str(tmp_path)).isEmpty()
    assert summarise_shard_mixture(sharded_df).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(sharded_df, 0)
