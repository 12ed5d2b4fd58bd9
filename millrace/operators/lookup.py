"""Fact-to-dimension joins, and prefilters for joining a batch with a much larger table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegralType

from millrace.functions.sql import all_not_null, join_identifiers, quoted
from millrace.operators.ranges import covering_ranges, overlap_predicate
from millrace.operators.skew import fits_one_task, estimate_hot_key_buckets
from millrace.session import estimate_size_bytes, is_broadcastable
from millrace.settings import KEY_FILTER_MIN_BYTES, Settings

JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")
# The Bloom filter is capped at this many rows of two longs, regardless of batch size.
KEY_FILTER_WORDS = 1 << 21
MIN_FILTER_WORDS = 1 << 10
# Each key sets BITS_PER_KEY bits in one word. At KEYS_PER_WORD, the false positive rate is about 1 in 30.
BITS_PER_KEY, KEYS_PER_WORD = 4, 8
# Approximate filter size per key once it is broadcast as a hash table.
FILTER_BYTES_PER_KEY = 8


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
    probed: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` on ``keys``, adding the dimension's other columns. Null keys never match.

    If the facts may be skewed towards one key or null, pass a high-cardinality fact column as ``spread_by``. Skewed
    facts are salted with it, and a hot key's dimension row is replicated for every salt. Hot keys are detected in an
    extra pass over the facts, or over ``probed``, a cheaper DataFrame with the same keys. Detection is skipped if
    the facts are small or Spark will broadcast the dimension.

    Unsalted joins rely on adaptive query execution (AQE). AQE splits a hot key only if both sides come directly from
    a shuffle, which is not the case when one was just aggregated by the same keys. A null-safe comparison hashes
    differently, which forces a separate shuffle on both sides.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {', '.join(JOIN_TYPES)}, not {how!r}")
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    lookup_df = dimension.filter(all_not_null(keys))
    conditions = [f"{quoted(key)} <=> {aliases[key]}" for key in keys]
    if spread_by:
        skip_detection = fits_one_task(facts) or is_broadcastable(dimension)
        salt_count = (
            "1"
            if skip_detection
            else _salt_counts(facts if probed is None else probed, dimension, keys)
        )
        lookup_df = lookup_df.selectExpr(
            "*", f"explode(sequence(0, {salt_count} - 1)) AS _salt"
        )
        conditions.append(
            f"IF({all_not_null(keys)}, pmod(hash({spread_by}), {salt_count}), hash({spread_by})) = _salt"
        )
    joined = facts.join(
        lookup_df.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop("_salt", *aliases.values())


def prefilter_by_keys(
    table_df: DataFrame,
    batch_keys: DataFrame,
    bytes_per_key: int = FILTER_BYTES_PER_KEY,
) -> DataFrame:
    """Prefilter ``table_df``, keeping all rows for ``batch_keys`` and either all or none for each other key.

    For a large table, most other keys are dropped during the scan, so the following shuffle scales with the batch
    rather than the table. If the first key is an integer, the scan also skips files and pages that contain none of
    the batch's values. This works best when the table is sorted by that key.

    The filter passes through the driver and grows with the batch. It is therefore skipped for a large batch if the
    table has less than ``bytes_per_key`` per batch key, since the shuffle is already proportional to the batch.
    """
    if not _is_large(table_df):
        return table_df
    key_count = _estimate_distinct_keys(batch_keys)
    if (
        key_count > MIN_FILTER_WORDS * KEYS_PER_WORD
        and estimate_size_bytes(table_df) < key_count * bytes_per_key
    ):
        return table_df
    leading_key = batch_keys.schema[0]
    if isinstance(leading_key.dataType, IntegralType):
        name = quoted(leading_key.name)
        table_df = table_df.filter(
            f"{name} IS NULL OR {overlap_predicate(name, name, covering_ranges(batch_keys.select(name)))}"
        )
    return apply_bloom_filter(table_df, batch_keys, _bloom_filter_word_count(key_count))


def prefilter_by_range(
    table_df: DataFrame,
    first: str,
    last: str,
    points: DataFrame,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Prefilter ``table_df``, keeping all rows whose integer interval ``[first, last]`` is near one of ``points``.

    An interval is near a point if it overlaps ``[point - before, point + after]``. For a large table, the scan skips
    files and pages that contain no such row.
    """
    if not _is_large(table_df):
        return table_df
    return table_df.filter(
        overlap_predicate(
            first,
            last,
            [(low - before, high + after) for low, high in covering_ranges(points)],
        )
    )


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, words: int | None = None
) -> DataFrame:
    """Filter ``rows`` with a Bloom filter of at most ``words`` longs, built from ``keys``.

    By default the filter is sized by the distinct key count, up to a limit, and skipped if the keys would saturate it.
    """
    key_hash = f"xxhash64({join_identifiers(keys.columns)})"
    cast_keys = keys.to(rows.select(*map(quoted, keys.columns)).schema.toNullable())
    if words is None:
        words = _bloom_filter_word_count(_estimate_distinct_keys(cast_keys))
    if not words:
        return rows
    word_index = f"pmod({key_hash} >> {6 * BITS_PER_KEY}, {words})"
    bitmask = " | ".join(
        f"shiftleft(1L, CAST(({key_hash} >> {6 * i}) & 63 AS INT))"
        for i in range(BITS_PER_KEY)
    )
    bitmap = cast_keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        broadcast(bitmap),
        expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        "left_semi",
    )


def _estimate_distinct_keys(keys: DataFrame) -> int:
    return keys.selectExpr(
        f"approx_count_distinct(xxhash64({join_identifiers(keys.columns)}))"
    ).first()[0]


def _bloom_filter_word_count(key_count: int) -> int:
    """Return the filter size in words for ``key_count`` keys, or 0 if they would saturate the largest filter."""
    word_count = key_count // KEYS_PER_WORD
    return (
        0
        if word_count > BITS_PER_KEY * KEY_FILTER_WORDS
        else min(max(word_count, MIN_FILTER_WORDS), KEY_FILTER_WORDS)
    )


def _salt_counts(facts: DataFrame, dimension: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL for a key's salt count, identical on both join sides. Powers of two limit the CASE branches."""
    names = list(map(quoted, keys))
    common_schema = facts.select(names).union(dimension.select(names)).schema
    # Strings that are equal under a collation may have different hashes.
    if " collate " in common_schema.simpleString():
        return "1"
    cast_keys = (
        f"CAST({name} AS {field.dataType.simpleString()})"
        for name, field in zip(names, common_schema)
    )
    key_hash = f"hash({', '.join(cast_keys)})"
    hashes_by_count = defaultdict(list)
    for hot_hash, bucket_count in estimate_hot_key_buckets(
        facts.filter(all_not_null(keys)), expr(key_hash)
    ).items():
        hashes_by_count[1 << (bucket_count - 1).bit_length()].append(str(hot_hash))
    cases = " ".join(
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in hashes_by_count.items()
    )
    return f"CASE {cases} ELSE 1 END" if cases else "1"


def _is_large(table_df: DataFrame) -> bool:
    return estimate_size_bytes(table_df) > Settings(table_df.sparkSession).number(
        KEY_FILTER_MIN_BYTES
    )
