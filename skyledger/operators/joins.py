"""Join strategies that adapt to input size and key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from skyledger.operators.picking import deduplicate_by_key
from skyledger.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.skyledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20
MAX_HOT_KEYS = 10_000
_SAMPLE_FRACTION = 0.02


def measure_size_bytes(df: DataFrame) -> int:
    """Return the size in bytes of ``df`` serialised as JSON, which is 0 only if it is empty.

    This executes the plan, so pass a cheap or checkpointed one. Spark's own estimate is
    unreliable: it accounts for neither file compression nor the rows an explode adds.
    """
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def is_small(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether ``df`` fits within the broadcast limit, measuring it unless ``size_bytes`` is given."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (measure_size_bytes(df) if size_bytes is None else size_bytes) <= limit


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``is_small``, otherwise a sort-merge join hint."""
    return broadcast(df) if is_small(df, size_bytes) else df.hint("merge")


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like_rows: DataFrame | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Inner or left join a possibly skewed ``left``, broadcasting ``right`` if it is small and salting otherwise.

    See ``salted_join`` for ``like_rows`` and ``row_id``.
    """
    if is_small(right):
        deduplicated = deduplicate_by_key(left, [row_id]) if row_id else left
        return deduplicated.join(broadcast(right), list(keys), how)
    return salted_join(left, right, keys, how, like_rows, row_id=row_id)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like_rows: DataFrame | None = None,
    part_rows: float = math.inf,
    row_id: str | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``left`` and replicating their ``right`` rows per salt.

    Hot keys are detected in a sample of ``left``, or of ``like_rows``, a cheaper plan with a similar key
    distribution. Sampling affects only partitioning, never the result. For joins with high fan-out, set
    ``part_rows`` to also salt keys with more than that many rows, however small their share of the data.

    If ``row_id`` is given, ``left`` is deduplicated on it. Rows with the same id must be exact duplicates.
    """
    dtypes = dict(left.dtypes)
    key_hash = xxhash64(*[col(name).cast(dtypes[name]) for name in keys])
    hot_keys = _detect_hot_keys(
        left if like_rows is None else like_rows, key_hash, part_rows
    )
    num_salts = _salt_count(key_hash, hot_keys)
    replicated = right.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    salted = left.withColumn("salt", _deterministic_salt(left, num_salts))
    if row_id:
        # Duplicates have the same keys and salt, so the join's own shuffle co-locates them.
        # Without hot keys the salt is a constant, which Spark removes from the join keys.
        join_keys = [*keys, "salt"] if hot_keys else keys
        partially_deduplicated = (
            deduplicate_hot_rows(salted, row_id) if hot_keys else salted
        )
        salted = deduplicate_by_key(
            partially_deduplicated.repartition(*join_keys), [*join_keys, row_id]
        )
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def deduplicate_hot_rows(
    df: DataFrame, row_id: str, part_rows: float = math.inf
) -> DataFrame:
    """Deduplicate only the rows with enough duplicates to skew a subsequent shuffle.

    Hot rows are detected by sampling ``row_id``. Other rows are not shuffled and keep their duplicates.
    A row with more than ``part_rows`` duplicates counts as hot, however small its share of the data.
    """
    key_hash = xxhash64(row_id)
    hot_keys = _detect_hot_keys(df, key_hash, part_rows)
    if not hot_keys:
        return df
    return df.filter(~key_hash.isin(*hot_keys)).union(
        df.filter(key_hash.isin(*hot_keys)).distinct()
    )


def prune_singleton_keys(
    df: DataFrame, key: str, like_rows: DataFrame | None = None
) -> DataFrame:
    """Drop nearly all rows with a unique integer ``key`` before a self-join, using one shuffle.

    Rows that share a key are always kept. Hot keys are salted as in ``salted_join`` and kept regardless of count.
    """
    key_hash = xxhash64(key)
    num_salts = _salt_count(
        key_hash, _detect_hot_keys(df if like_rows is None else like_rows, key_hash)
    )
    rows_per_key = F.count("*").over(Window.partitionBy("salted_key"))
    # XOR the salt into the key and reverse it afterwards, so that the key is shuffled only once.
    return (
        df.withColumn(
            "salt",
            when(num_salts > 1, _deterministic_salt(df, num_salts) + 1).otherwise(0),
        )
        .withColumn("salted_key", col(key).bitwiseXOR(col("salt")))
        .withColumn("sharers", rows_per_key)
        .filter("sharers > 1 OR salt > 0")
        .withColumn(key, expr("salted_key ^ salt"))
        .select(*df.columns)
    )


def _detect_hot_keys(
    df: DataFrame, key_hash: Column, part_rows: float = math.inf
) -> dict[int, int]:
    """Map each hot ``key_hash`` to the number of salt buckets needed to keep each within half an average partition."""
    max_salts = 2 * get_shuffle_partitions(df.sparkSession)
    counts = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .count()
    )
    # The first row of the rollup is the grand total. Fewer than three sampled rows are not evidence of skew.
    top_counts = (
        counts.filter("count >= 3")
        .orderBy(desc("count"), "key")
        .limit(min(4 * max_salts, MAX_HOT_KEYS))
        .collect()
    )
    bucket_size = (
        min(top_counts[0][1] / max_salts, part_rows * _SAMPLE_FRACTION)
        if top_counts
        else 0
    )
    return {
        value: min(math.ceil(count / bucket_size), max_salts)
        for value, count in top_counts[1:]
        if count > bucket_size
    }


def _salt_count(key_hash: Column, hot_keys: dict[int, int]) -> Column:
    """Return the number of salt buckets for ``key_hash``."""
    if not hot_keys:
        return lit(1)
    salts_by_key = expr(
        f"map({', '.join(f'{value}L, {count}' for value, count in hot_keys.items())})"
    )
    return when(key_hash.isin(*hot_keys), salts_by_key[key_hash]).otherwise(1)


def _deterministic_salt(df: DataFrame, num_salts: Column) -> Column:
    """Derive the salt from a hash of the row, so that a retried task partitions its rows identically."""
    # Spark cannot hash maps or variants.
    hash_inputs = [
        to_json(name) if "map<" in dtype or "variant" in dtype else name
        for name, dtype in df.dtypes
    ]
    return when(num_salts > 1, pmod(F.hash(*hash_inputs), num_salts)).otherwise(0)
