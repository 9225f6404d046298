"""Queries that run the corpus operators on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from linernotes.llm.chat import format_chats
from linernotes.llm.columns import text_digest, sanitise_text
from linernotes.llm.corpus import (
    COUNTING_VOCABULARY,
    PIECE_VOCABULARY,
    in_fold,
    read_corpus_table,
    get_vocabulary_path,
)
from linernotes.llm.decontamination import find_contamination
from linernotes.llm.embeddings import deduplicate_embeddings
from linernotes.llm.jaccard import jaccard_join
from linernotes.llm.katz import fit_and_score
from linernotes.llm.language import fit_languages, identify_languages
from linernotes.llm.pieces import encode_pieces
from linernotes.llm.repair import repair_conversations, explode_repaired_turns
from linernotes.llm.secret_scan import ENTROPY, SECRET_PATTERNS, scan_secrets
from linernotes.llm.sharding import assign_shards, write_shards
from linernotes.llm.token_counts import count_tokens
from linernotes.llm.toxicity import fit_toxicity, score_toxicity
from linernotes.llm.variants import group_spellings, extract_words
from linernotes.sources.scratch import new_folder


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, of=4)
    model = fit_languages(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    cache: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens. Pass a ``cache`` directory to reuse earlier counts."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer or get_vocabulary_path(COUNTING_VOCABULARY),
        cache or new_folder(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of pattern matches, and all spans."""

    def count_findings(kind: str) -> Column:
        return size(F.filter("secrets", lambda secret: secret["kind"] == kind)).cast(
            "long"
        )

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(array_distinct(spans), ",")

    pattern_matches = F.filter("secrets", lambda secret: secret["kind"] != ENTROPY)
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_findings(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in SECRET_PATTERNS
        ),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_findings(ENTROPY).alias("n_entropy"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, exactly or within a small edit distance."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        array_min("matches.distance").alias("min_distance"),
        "matches",
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether its text round-trips."""
    model = model or get_vocabulary_path(PIECE_VOCABULARY)
    documents = read_corpus_table(spark, data_dir, "documents")
    texts = documents.select(
        "doc_id", "text", text_digest(sanitise_text()).alias("digest")
    )
    return encode_pieces(texts, model, decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        (text_digest(col("text")) == col("digest")).alias("round_trip"),
        "ids",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Compute each document's log10 probability under a Katz model trained on 6/7 of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    texts = documents.select("doc_id", in_fold(2, of=7), "text")
    model, scored = fit_and_score(texts, ~col("held_out"), order)
    tokens = (
        lit(model.vocabulary.unigrams.value.tokens).cast("long").alias("train_tokens")
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", tokens, "base_score", "score"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    classes = jaccard_join(read_corpus_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, of=5)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out, "score", predicted
    )


def near_duplicate_vectors(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Find each vector's component and links at cosine similarity 0.9; ``exact`` gives full recall."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return deduplicate_embeddings(embeddings, recall=1 if exact else 0.98)


def formatted_chats(
    spark: SparkSession, data_dir: str, turns_per_row: int | None = None
) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's messages."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_chats(turns, turns_per_row=turns_per_row)


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Write documents to shards with equal row counts and source mix, and return a manifest.

    ``size`` is the text's byte length plus one for its separator. Shards are split by row count,
    so adding a shard would move rows between all of them, and ``grown_shard`` is null.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded = assign_shards(documents, shards, seed)
    text = coalesce("text", lit(""))
    return write_shards(sharded, output or new_folder(spark, "shards")).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make roles alternate."""
    return explode_repaired_turns(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = 7
) -> DataFrame:
    """Map each repeated word to a much more frequent spelling that it may be a variant of."""
    words = extract_words(read_corpus_table(spark, data_dir, "documents"), min_length)
    return group_spellings(words, min_length)
