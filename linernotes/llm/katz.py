"""A Katz backoff language model over a whole corpus, with no pruning and no vocabulary limit.

Low counts are discounted with Good-Turing, and each context redistributes exactly the freed
probability mass to the next lower order (Katz, "Estimation of probabilities from sparse data").
Each order is stored as a sharded table. Scoring routes each token to its n-gram's shard. On a miss,
the context's backoff weight is applied and the lookup continues at the next lower order.

Text is tokenised on ASCII whitespace, A-Z is lowercased, and each text gets one end token.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from linernotes.llm.ngram_shards import (
    SHARD_MESSAGE_SCHEMA,
    GoodTuring,
    Shard,
    Sharding,
    sum_ngram_counts,
    context_weights,
    gather,
    group_starts,
    lookup_hash_positions,
    scatter,
)
from linernotes.llm.tasks import map_cogroups, map_groups, map_rows, store
from linernotes.llm.vectors import hash_rows
from linernotes.llm.vocabulary import (
    BEGIN,
    Vocabulary,
    iter_block_ngrams,
    build_token_blocks,
)
from linernotes.operators.joins import balanced_join
from linernotes.operators.rows import spread, union_all
from linernotes.sources.scratch import drop_materialized, union_materialized

LOOKUP_PASSES = 3

_FINISHED = -1


@dataclass(frozen=True)
class OrderMetadata:
    """Metadata that every task needs to query the table for one n-gram order.

    ``split_weights`` holds the weights of contexts that ``sharding`` splits across shards.
    """

    length: int
    sharding: Sharding
    discounts: GoodTuring
    split_weights: np.ndarray

    def look_up(
        self, shard: Shard, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of seen n-grams, and each one's probability or, if unseen, backoff weight."""
        counts = np.append(shard.counts, 0)[
            lookup_hash_positions(*map(hash_rows, (shard.ngrams, ngrams)))
        ]
        contexts = hash_rows(shard.ngrams[:-1, group_starts(shard.ngrams[:-1])])
        context_idx = lookup_hash_positions(
            np.append(self.sharding.split, contexts), hash_rows(ngrams[:-1])
        )
        denominator, backoff = np.hstack(
            [self.split_weights, shard.weights, [[1], [1]]]
        )
        probability = self.discounts.discounted(counts) / denominator[context_idx]
        return counts > 0, np.where(counts > 0, probability, backoff[context_idx])


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model. ``tables[n]`` has one row per shard, for n from 2 to the model order."""

    vocabulary: Vocabulary
    orders: dict[int, OrderMetadata]
    tables: dict[int, DataFrame]
    shard_tokens: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Score every row, replacing ``text`` with the columns described in ``fit_and_score``."""
        token_blocks = build_token_blocks(documents, lit(False))
        encoded_blocks = self.vocabulary.number(token_blocks)
        drop_materialized(token_blocks)
        return self.score_blocks(encoded_blocks)

    def score_blocks(self, blocks: DataFrame) -> DataFrame:
        """Score blocks already encoded as vocabulary ids, with the same output as ``score``."""
        max_order = max(self.orders, default=1)
        unigrams = self.vocabulary.unigrams

        def sum_scores(block: pa.Table, partials: pa.Table) -> pa.Table:
            rows = block["rows"][0].values
            sums = np.zeros((4, len(rows)))
            for doc_idx, (token_ids,) in iter_block_ngrams(block, 1):
                counts, base_score, score = unigrams.value.describe(token_ids)
                for acc, values in zip(
                    sums, [None, counts > 0, base_score, score * (max_order == 1)]
                ):
                    acc += np.bincount(doc_idx, values, len(rows))
            if partials.num_rows:
                _, (doc_idx, log_probs) = gather(partials.sort_by("packed"))
                sums[3] += np.bincount(doc_idx, log_probs.view(np.float64), len(rows))
            return pa.table([*sums[:2].astype(np.int64), *sums[2:], rows], schema.names)

        schema = StructType.fromDDL(
            "n_tokens long, n_known long, base_score double, score double"
        )
        score_cols = schema.names.copy()
        schema.add("row", blocks.schema["rows"].dataType.elementType)
        partials = spread(self._log_probabilities(blocks, max_order), "block").groupBy(
            "block"
        )
        scored_df = map_cogroups(blocks.groupBy("block"), partials, sum_scores, schema)
        other_cols = scored_df.select("row.columns.*").drop("text", *score_cols).columns
        return scored_df.select(
            *(col("row.columns")[c].alias(c) for c in other_cols), *score_cols
        )

    def consult(
        self,
        order: int,
        requests: DataFrame,
        handler: Callable[[Shard, pa.Table], pa.Table],
    ) -> DataFrame:
        """Apply ``handler`` to each shard and its materialised requests, and store the responses.

        Hot shards are replicated and their requests salted by ``lane`` to mitigate skew. Shards
        are processed in several passes, so only a subset is held in shuffle files at any time.
        """

        def handle_requests(messages: pa.Table, shard: pa.Table) -> pa.Table:
            if not messages.num_rows:
                return messages.drop_columns("lane")
            return handler(Shard.from_table(shard, order), messages.sort_by("block"))

        def group_with_salt(df: DataFrame, salt: Column) -> GroupedData:
            salted_df = balanced_join(df, hot_shards, ["shard"], "left").withColumn(
                "lane", salt
            )
            return spread(salted_df.drop("lanes"), "shard", "lane").groupBy(
                "shard", "lane"
            )

        def run_lookup_pass(pass_id: int) -> DataFrame:
            in_pass = col("shard") % LOOKUP_PASSES == pass_id
            n_salts = coalesce("lanes", lit(1))
            request_groups = group_with_salt(
                requests.filter(in_pass), pmod(xxhash64("block", "packed"), n_salts)
            )
            all_salts = explode(sequence(lit(0), n_salts - 1))
            replicas = group_with_salt(self.tables[order].filter(in_pass), all_salts)
            return store(
                map_cogroups(
                    request_groups, replicas, handle_requests, SHARD_MESSAGE_SCHEMA
                )
            )

        n_replicas = ceil(F.sum("size") / (2 * self.shard_tokens)).alias("lanes")
        hot_shards = store(
            requests.groupBy("shard").agg(n_replicas).filter("lanes > 1")
        )
        passes = range(min(LOOKUP_PASSES, self.orders[order].sharding.count))
        responses = union_materialized([*map(run_lookup_pass, passes)])
        drop_materialized(hot_shards)
        return responses

    def _log_probabilities(self, blocks: DataFrame, max_order: int) -> DataFrame:
        """Return (document, partial sum of log10 probabilities) messages for each block."""
        if max_order == 1:
            return blocks.sparkSession.createDataFrame([], SHARD_MESSAGE_SCHEMA)
        sharding = self.orders[max_order].sharding

        def build_requests(block: pa.RecordBatch) -> Iterator[pa.Table]:
            for doc_idx, ngrams in iter_block_ngrams(block, max_order):
                block_id = block["block"][0].as_py()
                yield scatter(
                    sharding.shard_of(ngrams), block_id, np.vstack([ngrams, doc_idx])
                )

        requests = store(map_rows(blocks, build_requests, SHARD_MESSAGE_SCHEMA))
        partial_sums = union_all(self._back_off(max_order, requests))
        drop_materialized(requests)
        return partial_sums

    def _back_off(self, order: int, requests: DataFrame) -> list[DataFrame]:
        """Score the n-grams seen at this order, and recursively back off for the rest."""
        metadata = self.orders[order]
        lower_order = self.orders.get(order - 1)
        unigrams = self.vocabulary.unigrams

        def score_requests(shard: Shard, messages: pa.Table) -> pa.Table:
            block_ids, columns = gather(messages)
            seen, factors = metadata.look_up(shard, columns[:order])
            log_probs = np.log10(factors)
            unseen = columns[1:, ~seen]
            if lower_order is None:
                log_probs[~seen] += unigrams.value.describe(unseen[0])[2]
                return _sum_document_log_probs(block_ids, columns[order], log_probs)
            forwarded = scatter(
                lower_order.sharding.shard_of(unseen[:-1]), block_ids[~seen], unseen
            )
            return pa.concat_tables(
                [
                    _sum_document_log_probs(block_ids, columns[order], log_probs),
                    forwarded,
                ]
            )

        responses = self.consult(order, requests, score_requests)
        is_finished = col("shard") == _FINISHED
        lower_sums = (
            self._back_off(order - 1, responses.filter(~is_finished))
            if lower_order
            else []
        )
        return [responses.filter(is_finished), *lower_sums]


def fit_and_score(
    documents: DataFrame,
    is_training: Column,
    order: int = 2,
    discount_cutoff: int = 5,
    shard_tokens: int = 1 << 19,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the rows where ``is_training`` is true, and score all rows in the same pass.

    ``text`` is replaced by ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (log10 probability under add-one unigrams) and ``score`` (under the model). Existing columns
    with those names are overwritten, and all others are preserved. Null or empty text is scored as
    a single end token, long text is not truncated, and duplicate rows each count. Out-of-vocabulary
    words share one probability, which is 1 if there is no training data. Empty input gives empty
    output.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    token_blocks = build_token_blocks(documents, is_training)
    vocabulary = Vocabulary.count(token_blocks, discount_cutoff)
    encoded_blocks = vocabulary.number(token_blocks)
    drop_materialized(token_blocks)

    model = KatzModel(vocabulary, {}, {}, shard_tokens)
    unigrams = vocabulary.unigrams.value
    min_count = Sharding.quota(unigrams.tokens, shard_tokens)
    frequent = unigrams.frequent(min_count)
    for n in range(2, order + 1):
        frequent[(BEGIN,) * (n - 1)] = unigrams.texts
        sharding = Sharding(unigrams.tokens, shard_tokens, frequent)
        counts_df = _count_ngrams(model, encoded_blocks, n, sharding)
        frequent, discounts = _summarise_counts(
            counts_df, n, discount_cutoff, min_count
        )
        model.orders[n] = _compute_split_context_weights(
            counts_df, n, sharding, discounts
        )
        model.tables[n] = _compute_shard_context_weights(counts_df, n, discounts)
        drop_materialized(counts_df)
    return model, model.score_blocks(encoded_blocks)


def _count_ngrams(
    model: KatzModel, blocks: DataFrame, order: int, sharding: Sharding
) -> DataFrame:
    """Materialise sharded n-gram counts, with lower-order probabilities as the only weights row."""
    lower_order = model.orders.get(order - 1)
    unigrams = model.vocabulary.unigrams

    def count_block(block: pa.RecordBatch) -> Iterator[pa.Table]:
        is_training = (
            block["rows"][0].values.field("training").to_numpy(zero_copy_only=False)
        )
        for doc_idx, ngrams in iter_block_ngrams(block, order):
            ones = np.ones_like(doc_idx)
            counts = sum_ngram_counts(
                np.vstack([ngrams, ones]).compress(is_training[doc_idx], axis=1), order
            )
            partitioner, key = (
                (lower_order.sharding, counts[1:-1])
                if lower_order
                else (sharding, counts[:-1])
            )
            yield scatter(partitioner.shard_of(key), 0, counts)

    def add_lower_probs(shard: Shard, messages: pa.Table) -> pa.Table:
        counts = sum_ngram_counts(gather(messages)[1], order)
        _, lower_probs = lower_order.look_up(shard, counts[1:order])
        return scatter(
            sharding.shard_of(counts[:-1]),
            0,
            np.vstack([counts, lower_probs.view(np.int64)]),
        )

    def merge_counts(messages: pa.Table) -> pa.Table:
        columns = sum_ngram_counts(gather(messages)[1], order)
        if lower_order:
            lower_probs = columns[-1].view(np.float64)
        else:
            lower_probs = unigrams.value.probabilities(columns[1])
        shard = Shard(columns[:order], columns[order], lower_probs[None])
        return shard.to_table(messages["shard"][0].as_py())

    messages = map_rows(blocks, count_block, SHARD_MESSAGE_SCHEMA)
    if lower_order:
        requests = store(messages)
        messages = model.consult(order - 1, requests, add_lower_probs)
        drop_materialized(requests)
    counts_df = store(
        map_groups(
            spread(messages, "shard").groupBy("shard"),
            merge_counts,
            SHARD_MESSAGE_SCHEMA,
        )
    )
    drop_materialized(messages)
    return counts_df


def _summarise_counts(
    counts_df: DataFrame, order: int, discount_cutoff: int, min_count: int
) -> tuple[dict[tuple[int, ...], int], GoodTuring]:
    """Return the few n-grams seen at least ``min_count`` times, and the Good-Turing discounts."""

    def summarise_shard(row: pa.RecordBatch) -> Iterator[pa.Table]:
        shard = Shard.from_table(row, order)
        is_frequent = shard.counts >= min_count
        rare_counts = shard.counts[shard.counts <= discount_cutoff + 1]
        columns = [
            pa.array([np.bincount(rare_counts, minlength=discount_cutoff + 2)[1:]]),
            pa.array(
                [np.vstack([shard.ngrams, shard.counts])[:, is_frequent].T.ravel()]
            ),
        ]
        yield pa.table(columns, ["rare", "frequent"])

    histogram_col = array(*(F.sum(col("rare")[i]) for i in range(discount_cutoff + 1)))
    stats_df = map_rows(
        counts_df, summarise_shard, "rare array<long>, frequent array<long>"
    )
    histogram, frequent = stats_df.agg(
        histogram_col, flatten(collect_list("frequent"))
    ).first()
    frequent = {
        tuple(ids): count for *ids, count in np.reshape(frequent, (-1, order + 1))
    }
    return frequent, GoodTuring.estimate([frequency or 0 for frequency in histogram])


def _context_sums(shard: Shard, discounts: GoodTuring) -> tuple[np.ndarray, np.ndarray]:
    """Return the context hashes in a shard of counts, and their sums for ``context_weights``."""
    starts = group_starts(shard.ngrams[:-1])
    values = [shard.counts, discounts.discounted(shard.counts), shard.weights[0]]
    return hash_rows(shard.ngrams[:-1, starts]), np.add.reduceat(values, starts, axis=1)


def _compute_split_context_weights(
    counts_df: DataFrame, order: int, sharding: Sharding, discounts: GoodTuring
) -> OrderMetadata:
    """Compute weights for the few split contexts by aggregating their sums across shards."""
    sum_cols = ["total", "kept", "lower"]

    def sum_shard(row: pa.RecordBatch) -> Iterator[pa.Table]:
        contexts, sums = _context_sums(Shard.from_table(row, order), discounts)
        split_idx = lookup_hash_positions(sharding.split, contexts)
        yield pa.table([split_idx, *sums], ["place", *sum_cols]).filter(split_idx >= 0)

    partials = map_rows(
        counts_df, sum_shard, "place int, total double, kept double, lower double"
    )
    sums = np.zeros((len(sharding.split), len(sum_cols)))
    for split_idx, *values in partials.groupBy("place").sum(*sum_cols).collect():
        sums[split_idx] = values
    return OrderMetadata(order, sharding, discounts, context_weights(*sums.T))


def _compute_shard_context_weights(
    counts_df: DataFrame, order: int, discounts: GoodTuring
) -> DataFrame:
    """Materialise the final shards, with a denominator and a backoff weight for each context."""

    def compute_weights(row: pa.RecordBatch) -> Iterator[pa.Table]:
        shard = Shard.from_table(row, order)
        weights = context_weights(*_context_sums(shard, discounts)[1])
        yield Shard(shard.ngrams, shard.counts, weights).to_table(
            row["shard"][0].as_py()
        )

    return store(map_rows(counts_df, compute_weights, SHARD_MESSAGE_SCHEMA))


def _sum_document_log_probs(
    block_ids: np.ndarray, doc_idx: np.ndarray, log_probs: np.ndarray
) -> pa.Table:
    """Sum consecutive log probabilities for each document, and return the sums as messages."""
    starts = group_starts(np.array([block_ids, doc_idx]))
    sums = np.array(
        [doc_idx[starts], np.add.reduceat(log_probs, starts).view(np.int64)]
    )
    return scatter(np.full(len(starts), _FINISHED), block_ids[starts], sums)
