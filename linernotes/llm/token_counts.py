"""Count tokens using a cache keyed by content digest and tokenizer version.

Only digests are joined to the cache, which is read once and filtered by digest before any shuffle.
Texts are reread only for cache misses. Each distinct miss is encoded once and its count is appended
to the cache, so counting a mostly cached corpus costs little more than hashing it.
"""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from linernotes.llm.columns import text_digest, sanitise_text
from linernotes.llm.tasks import map_texts, store
from linernotes.llm.vectors import sizes_to_offsets, runs
from linernotes.llm.words import Utf8Buffer
from linernotes.operators.joins import balanced_join, bloom_filter_by_keys
from linernotes.operators.rows import empty_table
from linernotes.sources.filesystem import SharedPath
from linernotes.sources.scratch import drop_materialized, union_materialized

_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens long"
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_CHARS = 32
_CHARS_PER_CALL = 1 << 16


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizers ``.json`` file or a sentencepiece ``.model`` file."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"expected a .json or .model file, not {path}")
        return cls(file.suffix, file.read_bytes())

    def version(self) -> str:
        """Hash the file and its library version, which together determine a text's token count."""
        library = tokenizers if self.suffix == ".json" else sentencepiece
        library_version = f"{library.__name__} {library.__version__}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()


class TokenCountCache:
    """An append-only Parquet cache of ``(digest, n_tokens)``, partitioned by tokenizer version."""

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile):
        self._spark = spark
        self._partition = f"{cache_dir}/tokenizer={tokenizer.version()}"

    def entries(self) -> DataFrame:
        """Return the cached counts, which may include duplicates written by concurrent jobs."""
        if not SharedPath(self._spark, self._partition).exists():
            return empty_table(self._spark, _CACHE_ENTRY_SCHEMA)
        return self._spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(self._partition)

    def append(self, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(self._partition)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each ``(doc_id, text)`` row, including duplicates.

    Text is normalised before it is hashed, measured and tokenised: null becomes empty, invalid
    UTF-8 is repaired, and ``normalise`` can apply further changes, such as unifying line endings.
    Counts match the tokenizer library's for full texts of any length, without added special
    tokens, truncation or padding. Ids may be null or duplicated, and other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    spark = documents.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    cache = TokenCountCache(spark, cache_dir, tokenizer)
    text = sanitise_text(normalise(sanitise_text())) if normalise else sanitise_text()
    texts = documents.select(
        "doc_id", text.alias("text"), text_digest(text).alias("digest")
    )
    digests_df = store(
        texts.select(
            "doc_id", "digest", octet_length("text").cast("long").alias("n_bytes")
        )
    )

    cached_df = bloom_filter_by_keys(cache.entries(), digests_df, ["digest"])
    counts_df = store(
        cached_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    misses_df = store(
        digests_df.select("digest").distinct().join(counts_df, "digest", "left_anti")
    )
    if not misses_df.isEmpty():
        tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
        n_tokens = map_texts(
            col("text"),
            lambda batch: _build_token_counter(tokenizer_bc.value)(batch),
            "long",
        )
        # Filter out cache hits and deduplicate map-side before the texts are shuffled.
        deduped_df = bloom_filter_by_keys(
            texts.drop("doc_id"), misses_df, ["digest"]
        ).dropDuplicates(["digest"])
        uncached_df = deduped_df.join(misses_df, "digest", "left_semi")
        new_counts_df = store(uncached_df.select("digest", n_tokens.alias("n_tokens")))
        cache.append(new_counts_df)
        counts_df = union_materialized([counts_df, new_counts_df])
    drop_materialized(misses_df)
    return balanced_join(digests_df, counts_df, ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


@lru_cache(maxsize=1)
def _build_token_counter(tokenizer: TokenizerFile) -> Callable[[pa.Array], pa.Array]:
    if tokenizer.suffix == ".json":
        return _JsonTokenCounter(tokenizer.content.decode())
    model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
    return lambda texts: pa.array(
        [len(model.encode(text)) for text in texts.to_pylist()]
    )


class _JsonTokenCounter:
    """Count tokens with ``tokenizers``, caching per word when that cannot change the result."""

    def __init__(self, config_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_before_spaces(json.loads(config_json))
        self._remembered: dict[str, int] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return pa.array(self._encode(texts.to_pylist()), pa.int64())
        text = Utf8Buffer(texts)
        words = text.cut(
            (text.data == 0x20) & np.roll(text.within(r"[\p{L}\p{N}\p{P}\p{S}]"), 1)
        )
        vocab = words.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array([self._remembered.get(word, -1) for word in vocab], np.int64)
        uncached_words = vocab[counts < 0].tolist()
        counts[counts < 0] = new_counts = self._encode(uncached_words)
        if len(self._remembered) < _MAX_CACHED_WORDS:
            new_entries = zip(uncached_words, new_counts)
            self._remembered.update(
                entry
                for entry in new_entries
                if len(entry[0]) <= _MAX_CACHED_WORD_CHARS
            )
        return pa.array(np.diff(sizes_to_offsets(counts[words.codes])[words.offsets]))

    def _encode(self, texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for chunk in runs(np.fromiter(map(len, texts), np.int64), _CHARS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[chunk], add_special_tokens=False
            )
        ]


def _splits_before_spaces(config: dict) -> bool:
    """Return whether the tokenizer always splits between a visible character and a space after it."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(
            token["rstrip"] or " " in token["content"] for token in added_tokens
        )
    )
