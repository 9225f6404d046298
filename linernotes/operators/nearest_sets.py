"""Top-k set similarity search using Jaccard similarity.

Among sets with the same intersection with a query set, the smallest are the most similar to it. It
is therefore enough to keep, for every subset, the few smallest sets that contain it. This is exact
among sets of up to ``MAX_SUBSET_SIZE`` elements. Larger sets have too many subsets to enumerate and
are matched on MinHash samples instead. This gives each set a similarity threshold, and a
prefix-filter join on its rarest elements finds every set that exceeds it.

With many large sets and few distinct elements, that join produces most of the possible pairs, so
its size is computed first. If it is large, it runs only for a bounded validation sample of owners,
and the number of MinHash permutations is doubled until nearly all sampled owners are close to
their exact results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    floor,
    getbit,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from linernotes.functions.expressions import jaccard, let, struct_of
from linernotes.operators.joins import (
    balanced_join,
    many_to_many_join,
    disable_broadcast,
)
from linernotes.operators.rows import spread, top_per_group, union_all
from linernotes.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_aggregate,
    drop_materialized,
)

MAX_SUBSET_SIZE = 8
NUM_PERMUTATIONS = 32
# An owner is below target if its similarities sum to less than this fraction of the exact total.
# If 5% of owners were below target, the validation sample would pass only about 1% of the time.
MIN_SIMILARITY_RATIO = 0.9
JURY_SIZE, JURY_DISSENT = 256, 5


def find_nearest_neighbours(
    df: DataFrame, count: int, exact: bool = False
) -> DataFrame:
    """Return ``(owner, rank, other, jaccard)`` for each owner's ``count`` most similar owners.

    ``df`` has one ``(owner, elements)`` row per owner, with no duplicate elements. Reported
    similarities are never estimates. With ``exact``, they are also guaranteed to be the highest,
    regardless of cost.
    """
    top_k = count + 1
    hashes = sort_array(transform("elements", lambda element: xxhash64(element)))
    df = materialize(df.withColumn("elements", hashes))
    sets = materialize(
        top_per_group(df, ["elements"], ["owner"], top_k)
        .groupBy("elements")
        .agg(F.min("owner").alias("set"), collect_list("owner").alias("owners"))
    )
    sample = None if exact else df.orderBy(xxhash64("owner"), "owner").limit(JURY_SIZE)
    neighbours = F.filter("shortlist", lambda entry: entry["other"] != col("owner"))
    return (
        balanced_join(df, _build_shortlists(sets, top_k, sample), ["elements"])
        .select(
            "owner", posexplode(F.slice(neighbours, 1, count)).alias("index", "entry")
        )
        .select(
            "owner", (col("index") + 1).alias("rank"), "entry.other", "entry.jaccard"
        )
    )


def _build_shortlists(
    sets: DataFrame, top_k: int, sample: DataFrame | None
) -> DataFrame:
    """Return ``(elements, shortlist)`` with each distinct set's nearest owners, its own included."""

    def rank_candidates(*candidates: DataFrame) -> DataFrame:
        other_sets = sets.toDF("other_elements", "other_set", "others")
        neighbours = (
            union_all(pairs.select("set", "other_set") for pairs in candidates)
            .distinct()
            .join(other_sets, "other_set")
            .join(sets, "set")
            .withColumn("jaccard", jaccard("elements", "other_elements"))
            .select("set", "other_set", "jaccard", explode("others").alias("other"))
        )
        return materialize(
            top_per_group(neighbours, ["set"], [desc("jaccard"), "other"], top_k)
        )

    previous = []
    seeds = range(NUM_PERMUTATIONS)
    best = None
    while True:
        subsets, num_subsets = materialize_and_count(_subset_join_keys(sets, seeds))
        found = rank_candidates(*previous, _select_candidate_pairs(subsets, top_k))
        probes, join_size = materialize_and_aggregate(
            _select_probe_elements(sets, found, top_k), F.sum("holders")
        )
        drop_materialized(subsets, *previous)
        if sample is None or (join_size or 0) <= num_subsets * top_k:
            best = _probe_candidates(sets, probes)
            break
        if best is None:
            sample = materialize(sample.join(sets, "elements").groupBy("set").count())
            sample_matches, sample_probes = (
                df.join(sample, "set", "left_semi") for df in (found, probes)
            )
            best = rank_candidates(
                sample_matches, _probe_candidates(sets, materialize(sample_probes))
            )
        if _count_below_target(sample, found, best) <= JURY_DISSENT:
            break
        drop_materialized(probes)
        previous = [found]
        seeds = range(seeds.stop, 2 * seeds.stop)
    return (
        rank_candidates(found, best)
        .groupBy("set")
        .agg(
            sort_array(collect_list(struct("rank", "other", "jaccard"))).alias(
                "shortlist"
            )
        )
        .join(sets, "set")
        .select("elements", "shortlist")
    )


def _count_below_target(sample: DataFrame, found: DataFrame, best: DataFrame) -> int:
    """Count the sampled owners below the similarity target, ignoring their self-similarity of 1."""
    for name, matches in {"found": found, "best": best}.items():
        sample = sample.join(
            matches.groupBy("set").agg((F.sum("jaccard") - 1).alias(name)), "set"
        )
    below_target = sample.filter(col("found") < MIN_SIMILARITY_RATIO * col("best"))
    return below_target.agg(F.sum("count")).first()[0] or 0


def _build_inverted_index(sets: DataFrame) -> DataFrame:
    """Index sets by element and query size class, as ``(other_set, other_size, one, large)``.

    Small sets have already been matched with each other, so small queries only see large sets.
    """
    size = F.size("elements")
    size_classes = when(size > MAX_SUBSET_SIZE, lit([True, False])).otherwise(
        lit([True])
    )
    exploded = sets.withColumn("large", explode(size_classes))
    return exploded.select("set", size, explode("elements"), "large").toDF(
        "other_set", "other_size", "one", "large"
    )


def _select_probe_elements(sets: DataFrame, found: DataFrame, top_k: int) -> DataFrame:
    """Select each set's prefix-filter elements, with their index frequency as ``holders``.

    A candidate with similarity above ``to_beat`` shares at least ``min_overlap`` elements. After
    the set's most frequent elements are dropped, it must still share ``required`` of the rest.
    """
    size, threshold = col("size"), col("to_beat")
    kth_similarity = (
        when(F.count("*") == top_k, F.min("jaccard")).otherwise(0).alias("to_beat")
    )
    exploded = sets.select(
        "set", F.size("elements").alias("size"), explode("elements").alias("one")
    )
    exploded = exploded.withColumn("large", size > MAX_SUBSET_SIZE)
    counts = (
        _build_inverted_index(sets)
        .groupBy("one", "large")
        .agg(F.count("*").alias("holders"))
    )
    min_overlap = floor(size * threshold - 1e-9) + 1
    min_prefix_overlap = greatest(ceil(min_overlap / 3), lit(1))
    pending = disable_broadcast(exploded).join(
        found.groupBy("set").agg(kth_similarity), "set"
    )
    pending = pending.filter(
        (threshold < 1) & (size > threshold * (MAX_SUBSET_SIZE + 1))
    )
    frequency_rank = row_number().over(
        Window.partitionBy("set").orderBy("holders", "one")
    )
    return (
        balanced_join(pending, counts, ["one", "large"], "left", keys_like=exploded)
        .withColumns({"rarity": frequency_rank, "required": min_prefix_overlap})
        .filter(col("rarity") <= size - min_overlap + min_prefix_overlap)
        .select("set", "size", "to_beat", "required", "one", "large", "holders")
    )


def _probe_candidates(sets: DataFrame, probes: DataFrame) -> DataFrame:
    """Return ``(set, other_set)`` pairs that may exceed the probing set's similarity threshold."""
    inverted_index = spread(disable_broadcast(_build_inverted_index(sets)), "other_set")
    sizes = col("size"), col("other_size")
    return (
        many_to_many_join(inverted_index, probes.drop("holders"), ["one", "large"])
        .filter(least(*sizes) > col("to_beat") * greatest(*sizes))
        .groupBy("set", "other_set", "required")
        .count()
        .filter(col("count") >= col("required"))
        .select("set", "other_set")
    )


def _select_candidate_pairs(subsets: DataFrame, top_k: int) -> DataFrame:
    """Select the ``(set, other_set)`` candidate pairs for a full comparison.

    The largest common subset gives the exact similarity of two small sets, so their candidates can
    be pruned to the top k here. For a large set it is only a lower bound, so all are retained.
    """

    def lower_bound(other_size: Column) -> Column:
        return col("shared") / (col("size") + other_size - col("shared"))

    posting = struct_of(other_set=col("set"), other_size=col("size"))
    posting_lists = (
        top_per_group(subsets, ["subset"], ["size", "set"], top_k)
        .groupBy("subset")
        .agg(collect_list(posting).alias("holders"))
    )
    # A full posting list guarantees that top_k candidates reach its smallest lower bound.
    threshold = when(
        F.size("holders") == top_k, lower_bound(array_max("holders.other_size"))
    )
    set_window = Window.partitionBy("set")
    is_large = col("size") > MAX_SUBSET_SIZE
    return (
        spread(balanced_join(subsets, posting_lists, ["subset"]), "set")
        .withColumn("assured", F.max(threshold.otherwise(0)).over(set_window))
        .select("set", "size", "shared", "assured", inline("holders"))
        .withColumn("bound", lower_bound(col("other_size")))
        .filter((col("bound") >= col("assured")) | is_large)
        .groupBy("set", "size", "other_set")
        .agg(F.max("bound").alias("bound"))
        .withColumn(
            "rank", row_number().over(set_window.orderBy(desc("bound"), "other_set"))
        )
        .filter((col("rank") <= top_k) | is_large)
        .select("set", "other_set")
    )


def _subset_join_keys(sets: DataFrame, seeds: range) -> DataFrame:
    """Return ``(set, size, subset, shared)`` with the hash and size of each subset to join on."""
    elements = col("elements")
    size = F.size("elements")
    is_small = size <= MAX_SUBSET_SIZE
    subsets = when(is_small, _all_subsets(elements)).otherwise(
        _sample_subsets(elements, seeds)
    )
    return (
        spread(sets, "set")
        .select("set", size.alias("size"), explode(subsets).alias("part"))
        .select(
            "set",
            "size",
            xxhash64("part").alias("subset"),
            F.size("part").alias("shared"),
        )
    )


def _all_subsets(elements: Column) -> Column:
    def apply_mask(mask: Column) -> Column:
        return F.filter(elements, lambda _, index: getbit(mask, index) == 1)

    return transform(
        sequence(lit(1), F.pow(2, F.size(elements)).cast("int") - 1), apply_mask
    )


def _sample_subsets(elements: Column, seeds: range) -> Column:
    """Return the full set, its singletons, and short prefixes of each MinHash permutation.

    All sets use the same seeds, so similar sets are likely to produce the same subsets.
    """

    def get_prefixes(permutation: Column) -> Column:
        lengths = sequence(lit(2), lit(MAX_SUBSET_SIZE))
        return transform(
            lengths, lambda length: sort_array(F.slice(permutation, 1, length))
        )

    def sample_with_seed(seed: Column) -> Column:
        keyed = transform(elements, lambda x: struct_of(key=xxhash64(seed, x), one=x))
        return let(sort_array(keyed)["one"], get_prefixes)

    sampled = flatten(
        transform(sequence(lit(seeds[0]), lit(seeds[-1])), sample_with_seed)
    )
    singletons = transform(elements, lambda x: array(x))
    return concat(array(elements), singletons, array_distinct(sampled))
