"""Many-to-one joins that handle skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.expressions import case_when, is_in, named_columns
from tillmark.session import get_shuffle_partitions
from tillmark.sources.scratch import materialize

_SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows than this are sampling noise, or too small to be worth salting.
_MIN_SAMPLED_ROWS = 20
# Keys are salted until no salt bucket exceeds the average partition size divided by this value.
_SALTS_PER_PARTITION = 4
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_FILTER_WORDS = 1 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate lies within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def find_hot_keys(
    df: DataFrame, key: str, n_partitions: int | None = None
) -> dict[object, int]:
    """Return salt counts for values of ``key``, including null, that exceed a quarter of an average partition.

    A key's salt count is proportional to its sampled frequency, rounded up to a power of two. There are at most four
    hot keys and eight salts per partition. ``n_partitions`` defaults to the session's shuffle partition count.
    """
    n_buckets = _SALTS_PER_PARTITION * (
        n_partitions or get_shuffle_partitions(df.sparkSession)
    )
    counts = (
        df.select(key)
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .rollup(key)
        .agg(*named_columns(n="count(*)", is_total=f"grouping({key})"))
        .filter(f"n >= {_MIN_SAMPLED_ROWS}")
        .orderBy(["is_total", "n"], ascending=False)
        .take(1 + n_buckets)
    )
    relative_sizes = {row[key]: n_buckets * row.n / counts[0].n for row in counts[1:]}
    return {
        value: 2 ** math.ceil(math.log2(size))
        for value, size in relative_sizes.items()
        if size > 1
    }


def salt_count_expr(key: str, hot_keys: Mapping[object, int]) -> str:
    """Return a SQL expression for the salt count of a row's ``key``, given the result of :func:`find_hot_keys`."""
    keys_by_salt_count = defaultdict(list)
    for value, n_salts in hot_keys.items():
        keys_by_salt_count[n_salts].append(value)
    cases = [
        (is_in(key, values), n_salts) for n_salts, values in keys_by_salt_count.items()
    ]
    return case_when([(f"{key} IS NULL", hot_keys.get(None, 1)), *cases], 1)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` many-to-one on ``key``; ``how`` must be inner or left.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled: fact rows with hot keys
    (a best-selling product, a reseller) are salted across partitions, and only those keys' dimension rows are
    replicated. Sampling for hot keys affects only partition balance, never the result. If ``facts`` is
    expensive to compute, pass the source table of its keys as ``keys_from``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    hot_keys = find_hot_keys(facts if keys_from is None else keys_from, key)
    if not hot_keys:
        return facts.join(dimension, key, how)

    n_salts = salt_count_expr(key, hot_keys)
    # Hashing the partition ID spreads even duplicate rows. Unlike a random salt, it is stable across task retries.
    salted_facts = facts.selectExpr(
        "*", f"pmod(xxhash64(*, spark_partition_id()), {n_salts}) AS _salt"
    )
    replicated_dimension = dimension.selectExpr(
        "*", f"explode(sequence(0L, {n_salts} - 1L)) AS _salt"
    )
    return salted_facts.join(replicated_dimension, [key, "_salt"], how).drop("_salt")


def flag_matches(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    flag_column: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` marking facts whose ``key`` exists in ``dimension``. Null keys never match.

    Unmatched keys are computed eagerly by shuffling only the keys. Facts are shuffled only if there are too many
    unmatched keys to broadcast. ``keys_from`` is as in :func:`lookup_join`, but must contain every key in ``facts``.
    """
    keys_from = facts if keys_from is None else keys_from
    all_keys = keys_from.selectExpr(key, "true AS _unmatched").union(
        dimension.selectExpr(key, "false")
    )
    unmatched = (
        all_keys.groupBy(key)
        .agg(*named_columns(_unmatched="every(_unmatched)"))
        .filter("_unmatched")
    )
    joined = lookup_join(
        facts, materialize(unmatched, "unmatched_keys"), key, "left", keys_from
    )
    return joined.select(
        *facts.columns,
        *named_columns(**{flag_column: f"{key} IS NOT NULL AND _unmatched IS NULL"}),
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a Bloom filter built from ``keys``, keeping all matches and some false positives.

    Use before an exact join to keep most unmatched rows out of its shuffle. The key columns must have the same
    types on both sides. ``rows`` is not shuffled and only the filter is broadcast. Its size is bounded, so the
    false positive rate rises once there are tens of millions of keys.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"pmod({key_hash}, {_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = keys.groupBy(*named_columns(_word=word_index)).agg(
        *named_columns(_bits=f"bit_or({bitmask})")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"_word = {word_index} AND (_bits | {bitmask}) = _bits"),
        "left_semi",
    )
