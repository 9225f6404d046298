"""Jaccard set similarity join that avoids comparing every pair of sets sharing an element."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linernotes.functions.expressions import jaccard
from linernotes.operators.joins import balanced_join, many_to_many_join
from linernotes.operators.pairs import member_pairs
from linernotes.operators.rows import spread
from linernotes.sources.scratch import materialize, drop_materialized

SIGNATURE_SIZE = 4
SHARED_PER_CLASS = 7
MAX_ARRAY_LENGTH = 2000


def similar_set_pairs(
    elements: DataFrame, threshold: float, longest_array: int = MAX_ARRAY_LENGTH
) -> DataFrame:
    """Find pairs of owners with similar sets, given ``(owner, element)`` rows.

    Returns ``(first, second, jaccard)``. Every pair that meets the threshold and shares at least
    ``SIGNATURE_SIZE`` elements is found. Sets larger than ``longest_array`` are never collected
    into an array; they are compared with row-level joins.
    """
    hashed = elements.select("owner", xxhash64("element").alias("element"))
    row_counts = hashed.groupBy("owner").count()
    large_owners = materialize(
        row_counts.filter(col("count") > longest_array * threshold)
    )
    if large_owners.isEmpty():
        return _pairs_of_short_sets(hashed, threshold)

    large_owner_rows = materialize(
        balanced_join(hashed, large_owners, ["owner"], "left_semi").distinct()
    )
    sizes = materialize(large_owner_rows.groupBy("owner").agg(count("*").alias("size")))
    oversized_sets = sizes.filter(col("size") > longest_array)
    short_set_rows = balanced_join(hashed, oversized_sets, ["owner"], "left_anti")
    candidate_sizes = sizes.filter(col("size") > longest_array * threshold)
    long_pairs = _pairs_by_rows(large_owner_rows, candidate_sizes, threshold).filter(
        (col("larger_size") > longest_array) & (col("jaccard") >= threshold)
    )
    return _pairs_of_short_sets(short_set_rows, threshold).union(
        long_pairs.drop("larger_size")
    )


def _pairs_by_rows(rows: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """Return ``(first, second, jaccard, larger_size)`` for candidate pairs of sets in ``sizes``.

    Candidates are generated without each set's most frequent elements, which removes at most half
    of the required overlap. Only pairs that retain the other half are compared in full.
    """
    overlap = col("count")
    first_size = col("first_size")
    second_size = col("second_size")
    larger_size = greatest(first_size, second_size)
    set_rows = materialize(balanced_join(rows, sizes, ["owner"], "left_semi"))
    candidates = materialize(
        member_pairs(
            _drop_most_frequent(set_rows, threshold / 2).toDF("member", "group")
        )
        .groupBy("first", "second")
        .count()
        .join(sizes.toDF("first", "first_size"), "first")
        .join(sizes.toDF("second", "second_size"), "second")
        .filter(overlap >= floor(larger_size * threshold / 2))
        .drop("count")
    )
    return (
        many_to_many_join(set_rows.toDF("first", "element"), candidates, ["first"])
        .join(set_rows.toDF("second", "element"), ["second", "element"], "left_semi")
        .groupBy(*candidates.columns)
        .count()
        .select(
            "first",
            "second",
            (overlap / (first_size + second_size - overlap)).alias("jaccard"),
            larger_size.alias("larger_size"),
        )
    )


def _drop_most_frequent(rows: DataFrame, max_fraction: float) -> DataFrame:
    """Drop up to ``max_fraction`` of each set's ``(owner, element)`` rows, most frequent first."""
    frequencies = rows.groupBy("element").agg(count("*").alias("holders"))
    with_frequency = materialize(balanced_join(rows, frequencies, ["element"]))
    window = Window.partitionBy("owner")
    element_count = F.sum("count")
    cumulative_fraction = element_count.over(
        window.orderBy(desc("holders"))
    ) / element_count.over(window)
    cutoffs = (
        with_frequency.groupBy("owner", "holders")
        .count()
        .withColumn("as_common", cumulative_fraction)
        .filter(col("as_common") > max_fraction)
        .groupBy("owner")
        .agg(F.max("holders").alias("cut"))
    )
    filtered = balanced_join(with_frequency, cutoffs, ["owner"]).filter(
        col("holders") <= col("cut")
    )
    return materialize(filtered.select("owner", "element"))


def _pairs_of_short_sets(hashed: DataFrame, threshold: float) -> DataFrame:
    """Deduplicate and compare the sets, then expand the matches to all owners of each set."""
    fingerprint = struct(*(xxhash64(lit(seed), "elements") for seed in (1, 2)))
    owner_sets = materialize(
        hashed.groupBy("owner")
        .agg(sort_array(collect_set("element")).alias("elements"))
        .filter(F.size("elements") >= SIGNATURE_SIZE)
        .withColumn("set", fingerprint)
    )
    distinct_sets = owner_sets.groupBy("elements").agg(F.min("owner").alias("member"))
    signatures = materialize(
        _signature_hashes(_prefix_classes(spread(distinct_sets, "elements"), threshold))
    )
    matches = materialize(
        member_pairs(signatures)
        .select("first", "second")
        .distinct()
        .join(owner_sets.toDF("first", "first_elements", "first_set"), "first")
        .join(owner_sets.toDF("second", "second_elements", "second_set"), "second")
        .withColumn("jaccard", jaccard("first_elements", "second_elements"))
        .filter(col("jaccard") >= threshold)
        .select("first_set", "second_set", "jaccard")
    )
    drop_materialized(signatures)

    owners = owner_sets.select("set", "owner")
    owner_matches = balanced_join(
        owners.toDF("first_set", "one"), matches, ["first_set"]
    )
    similar_pairs = many_to_many_join(
        owners.toDF("second_set", "other"), owner_matches, ["second_set"]
    ).select(least("one", "other"), greatest("one", "other"), "jaccard")
    identical_pairs = member_pairs(owners.toDF("group", "member"))
    return identical_pairs.select("first", "second", lit(1.0).alias("jaccard")).union(
        similar_pairs
    )


def _prefix_classes(sets: DataFrame, threshold: float) -> DataFrame:
    """Split each set's prefix by class for prefix filtering, returning ``(member, classes, part)``.

    Elements are sorted and assigned to m classes. If two sets share o elements, the first 3m + 1
    of those lie within each set's prefix of length size - o + 3m + 1, so the prefixes share four
    elements of one class (Wang et al., "Local similarity search for unstructured text"). m doubles
    whenever o does, which keeps the parts small. Each set is split once for every m that the size
    of a matching set could require.
    """
    size = F.size("elements")
    num_classes = col("classes")
    min_overlap = ceil(size * threshold - 1e-9)

    def log2_classes(overlap: Column) -> Column:
        return length(F.bin(floor(overlap / SHARED_PER_CLASS))) - 1

    overlap_bound = when(num_classes > 1, num_classes * SHARED_PER_CLASS).otherwise(
        SIGNATURE_SIZE
    )
    prefix_length = (
        size
        - greatest(min_overlap, overlap_bound)
        + (SIGNATURE_SIZE - 1) * num_classes
        + 1
    )
    prefix = F.slice("elements", 1, prefix_length.cast("int"))
    part = F.filter(prefix, lambda element: pmod(element, num_classes) == col("class"))
    return (
        sets.withColumn(
            "power", explode(sequence(log2_classes(min_overlap), log2_classes(size)))
        )
        .withColumn("classes", F.pow(2, "power").cast("int"))
        .withColumn("class", explode(sequence(lit(0), num_classes - 1)))
        .select("member", "classes", part.alias("part"))
    )


def _signature_hashes(parts: DataFrame) -> DataFrame:
    """Hash every four-element combination of each part, returning ``(member, group)``.

    Each blocking key covers four elements, so a single frequent element cannot cause skew.
    """
    signatures = parts.toDF("member", "group", "rest")
    for remaining in reversed(range(SIGNATURE_SIZE)):
        candidates = F.slice("rest", 1, greatest(F.size("rest") - remaining, lit(0)))
        signatures = signatures.select(
            "*", posexplode(candidates).alias("index", "element")
        ).select(
            "member",
            xxhash64("group", "element").alias("group"),
            F.slice("rest", col("index") + 2, F.size("rest")).alias("rest"),
        )
    return signatures.drop("rest")
