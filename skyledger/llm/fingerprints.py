"""Homomorphic hashing of a text's paragraphs (Bellare and Micciancio's LtHash), using only SQL functions.

Each paragraph is hashed to a vector of ``NUM_LANES`` integers, and a fingerprint is the sum of those
vectors modulo 2**32. It is independent of paragraph order but sensitive to paragraph counts, and can be
updated incrementally by adding and subtracting only the changed paragraphs. The integers are signed and
only 16 bits wide, so sums rarely overflow, and the cosine similarity of two fingerprints estimates their
paragraph overlap. The hash protects against accidental collisions, not adversarial ones.

A paragraph is a non-empty, newline-delimited segment. Null text has no paragraphs and hashes to the zero vector.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    col,
    collect_list,
    conv,
    equal_null,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from skyledger.functions.arrays import bind_once
from skyledger.llm.columns import null_to_empty

NUM_LANES = 128
_HEX_DIGITS = 8


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text as an array of integers."""
    paragraphs = array_remove(split(null_to_empty(text), "\n"), "")

    def sum_lane(digests: Column, lane: Column) -> Column:
        zero = lit(0).cast("long")
        return aggregate(
            digests,
            zero,
            lambda acc, digest: acc + shiftright(xxhash64(lane, digest), 48),
        )

    return bind_once(
        transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256))),
        lambda digests: transform(
            _lane_indices(), lambda lane: _wrap_to_int32(sum_lane(digests, lane))
        ),
    )


def update_fingerprint(
    current: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update a fingerprint by adding the paragraphs in ``inserted`` and subtracting those in ``deleted``."""
    deltas = zip_with(
        fingerprint(inserted),
        fingerprint(deleted),
        lambda added, removed: added.cast("long") - removed,
    )
    return zip_with(current, deltas, lambda lane, delta: _wrap_to_int32(lane + delta))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return cosine similarity clamped to [0, 1]. Equal fingerprints score 1; otherwise an undefined cosine scores 0.

    This estimates the shared paragraph count divided by the geometric mean of both counts, to within about 0.09.
    """

    def dot(u: Column | str, v: Column | str) -> Column:
        return aggregate(
            zip_with(u, v, lambda a, b: a.cast("double") * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    cosine = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    return when(equal_null(left, right), 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def to_hex(lanes: Column | str) -> Column:
    """Encode a fingerprint as a fixed-length hex string."""
    digits = transform(
        lanes,
        lambda lane: lpad(
            F.hex(lane.cast("long").bitwiseAND(0xFFFFFFFF)), _HEX_DIGITS, "0"
        ),
    )
    return lower(array_join(digits, ""))


def from_hex(hex_string: Column | str) -> Column:
    """Decode a fingerprint from a hex string produced by ``to_hex``."""

    def parse_lane(text: Column, lane: Column) -> Column:
        return _wrap_to_int32(
            conv(substr(text, lane * _HEX_DIGITS + 1, lit(_HEX_DIGITS)), 16, 10).cast(
                "long"
            )
        )

    return bind_once(
        hex_string,
        lambda text: transform(_lane_indices(), lambda lane: parse_lane(text, lane)),
    )


def with_fingerprints(
    documents: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or overwrite ``output_col`` with the fingerprint of ``text_col``, without shuffling or deduplicating."""
    return documents.withColumn(output_col, fingerprint(text_col))


def aggregate_fingerprints(documents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute one ``fingerprint`` over all paragraphs in each ``keys`` group, to compare corpus shards or copies.

    Null keys form their own group, duplicate rows are each counted, and empty input yields no rows. Sums are
    partially aggregated before the shuffle, so large groups do not cause skew.
    """
    group_key = struct(*keys) if keys else lit(0)
    lanes = documents.select(
        group_key.alias("group"), posexplode(fingerprint("text")).alias("lane", "value")
    )
    modular_sum = pmod(F.sum(col("value").cast("decimal(20)")), lit(1 << 32)).cast(
        "long"
    )
    lane_sums = lanes.groupBy("group", "lane").agg(
        _wrap_to_int32(modular_sum).alias("value")
    )
    sorted_lanes = sort_array(collect_list(struct("lane", "value")))
    grouped = lane_sums.groupBy("group").agg(sorted_lanes["value"].alias("fingerprint"))
    return grouped.select(
        *[col("group")[key].alias(key) for key in keys], "fingerprint"
    )


def _lane_indices() -> Column:
    return sequence(lit(0), lit(NUM_LANES - 1))


def _wrap_to_int32(value: Column) -> Column:
    """Wrap a long modulo 2**32 into the signed 32-bit range."""
    return shiftright(shiftleft(value, 32), 32).cast("int")
