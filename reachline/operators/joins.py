"""Join and union helpers. The joins are null-safe and keep tasks balanced when join keys are skewed."""

import math
import re
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from reachline.functions.sql import exprs, quoted
from reachline.scratch import materialize
from reachline.session import is_broadcast_size, get_shuffle_partitions, create_small_df

# A group with fewer rows than this setting is never split across tasks.
MIN_SLICE_ROWS_SETTING = "spark.reachline.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 100_000

# Sampled rows per slice; slice sizes then vary by about an eighth.
SAMPLES_PER_SLICE = 64
_SLICES_PER_PARTITION = 4

# The Bloom filter has at most this many 64-bit words, and each key sets a few bits in one of them. With ten million
# keys, the false positive rate is about 5%.
_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is processed by a single task."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))


def get_max_slices(spark: SparkSession) -> int:
    """Return the slice limit shared by all hot keys. It bounds their broadcast metadata regardless of data size."""
    return _SLICES_PER_PARTITION * get_shuffle_partitions(spark)


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality. ``how`` is inner, left, full, semi or anti."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), condition, how)
    if how in ("semi", "anti"):
        return joined
    if how == "full":
        joined = joined.withColumns(
            {
                key: expr(f"coalesce({key}, {alias})")
                for key, alias in key_aliases.items()
            }
        )
    return joined.drop(*key_aliases.values())


def split_by_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split materialized ``rows``, without shuffling them, into possible matches for ``keys`` and non-matches.

    Only the first part then needs a join. The keys are broadcast as a Bloom filter of bounded size, so more keys only
    make that part larger. If ``keys`` is small enough for Spark to broadcast, no filter is needed and the second part
    is None.
    """
    if is_broadcast_size(keys):
        return rows, None
    dtypes = dict(rows.dtypes)
    hash_expr = f"xxhash64({', '.join(f'cast({key} AS {dtypes[key]})' for key in keys.columns)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    bloom_exprs = (
        f"shiftright({hash_expr}, {6 * _BITS_PER_KEY}) & {_FILTER_WORDS - 1} AS _word",
        f"{mask} AS _mask",
    )
    bloom_filter = (
        keys.selectExpr(*bloom_exprs)
        .groupBy("_word")
        .agg(*exprs("bit_or(_mask) AS _bits"))
    )
    probed = rows.selectExpr("*", *bloom_exprs).join(
        broadcast(bloom_filter), "_word", "left"
    )
    matched_bits = "coalesce(_bits & _mask, 0)"
    candidates, unmatched = (
        probed.filter(f"{matched_bits} {op} _mask").select(*rows.columns)
        for op in ("=", "!=")
    )
    return candidates, unmatched


def lookup_join(
    rows: DataFrame,
    *lookups: DataFrame,
    on: Sequence[str],
    how: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to each lookup in turn. ``how`` is any ``join_on`` join type except full.

    Lookups under Spark's broadcast threshold need no skew handling. Otherwise each hot key is salted across several
    tasks, and only the lookup rows of those keys are replicated. The salt is a hash of the row's values, so it is
    deterministic across task retries, and ``rows`` is shuffled once for all lookups.

    ``probe`` replaces ``rows`` for hot key detection, where it is cheaper to compute.
    """
    hot_keys = (
        None
        if all(map(is_broadcast_size, lookups))
        else find_hot_keys(rows if probe is None else probe, on)
    )
    if hot_keys is None:
        return reduce(partial(join_on, keys=on, how=how), lookups, rows)

    def add_salt(df: DataFrame, salt: str) -> DataFrame:
        return join_on(df, broadcast(hot_keys), on, "left").selectExpr(
            "* EXCEPT (_n_salts)", f"{salt} AS _salt"
        )

    salted_rows = add_salt(rows, f"if(_n_salts IS NULL, 0, {_row_salt_expr(rows)})")
    replicated_lookups = (
        add_salt(lookup, "explode(sequence(0, coalesce(_n_salts, 1) - 1))")
        for lookup in lookups
    )
    return reduce(
        partial(join_on, keys=[*on, "_salt"], how=how), replicated_lookups, salted_rows
    ).drop("_salt")


def _row_salt_expr(rows: DataFrame) -> str:
    """Build a SQL expression that hashes the whole row to one of ``_n_salts`` salts.

    Spark cannot hash maps or variants, so those are cast to strings.
    """
    column_exprs = (
        (
            f"string({quoted(name)})"
            if re.search(r"\b(map<|variant\b)", dtype)
            else quoted(name)
        )
        for name, dtype in rows.dtypes
    )
    return f"int(pmod(xxhash64({', '.join(column_exprs)}), _n_salts))"


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    expand: Callable[[DataFrame], DataFrame] = lambda sample: sample,
) -> DataFrame | None:
    """Return the keys with too many rows for one task, each with its salt count ``_n_salts``, or None if none exist.

    Keys are detected by sampling, which affects how work is distributed but never the result. At most
    ``get_max_slices`` keys are returned, since any further key holds less than one in that many rows. If each row
    produces many keyed rows, derive them in ``expand`` so that only the sample is expanded.
    """
    spark = rows.sparkSession
    max_slices = get_max_slices(spark)
    sample_fraction = min(1.0, SAMPLES_PER_SLICE / get_min_slice_rows(spark))
    min_slice_size = sample_fraction * get_min_slice_rows(spark)
    sample_counts = expand(rows.sample(sample_fraction, seed=0)).groupBy(*keys).count()
    top_keys = (
        sample_counts.filter(f"count > {min_slice_size}")
        .orderBy(desc("count"))
        .take(max_slices)
    )
    if not top_keys:
        return None
    slice_size = max(min_slice_size, sum(count for *_, count in top_keys) / max_slices)
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in sample_counts.dtypes[:-1]
    )
    salt_counts = [(*key, math.ceil(count / slice_size)) for *key, count in top_keys]
    return create_small_df(spark, f"{key_schema}, _n_salts int", salt_counts)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join materialized DataFrames whose keys may be skewed on either side, or only in the join output.

    For each hot key, the side with more rows is salted and the other is replicated. At most ``get_max_slices`` keys
    are split, since any further key produces less than one in that many output rows.
    """
    spark = left.sparkSession
    keys = union_by_name(
        left.selectExpr(*on, "true AS _is_left"),
        right.selectExpr(*on, "false AS _is_left"),
    )
    n_left = "count_if(_is_left)"
    n_right = "count_if(NOT _is_left)"
    agg_exprs = exprs(
        f"{n_left} >= {n_right} AS _deals_left", f"double({n_left}) * {n_right} AS _n"
    )
    key_stats = keys.groupBy(*on).agg(*agg_exprs)
    top_keys = (
        key_stats.filter(f"_n > {get_min_slice_rows(spark)}")
        .orderBy(desc("_n"))
        .take(get_max_slices(spark))
    )
    if not top_keys:
        return join_on(left, right, on)
    slice_size = max(
        get_min_slice_rows(spark),
        sum(n_rows for *_, n_rows in top_keys) / get_max_slices(spark),
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in key_stats.dtypes[:-1])
    salt_counts = [
        (*key_and_side, math.ceil(n_rows / slice_size))
        for *key_and_side, n_rows in top_keys
    ]
    hot_keys = broadcast(create_small_df(spark, f"{schema}, _n_salts int", salt_counts))

    def add_salt(df: DataFrame, is_larger_side: str) -> DataFrame:
        salt = f"explode(if({is_larger_side}, array({_row_salt_expr(df)}), sequence(0, coalesce(_n_salts, 1) - 1))) AS _salt"
        return join_on(df, hot_keys, on, "left").selectExpr(
            "* EXCEPT (_deals_left, _n_salts)", salt
        )

    return join_on(
        add_salt(left, "_deals_left"),
        add_salt(right, "NOT _deals_left"),
        [*on, "_salt"],
    ).drop("_salt")


def full_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that may be skewed on either side, a case Spark's skew handling does not cover.

    Only rows with hot keys are isolated and salted. Without hot keys, this is a single plain join.
    """
    both_broadcastable = is_broadcast_size(left) and is_broadcast_size(right)
    hot_keys = (
        None
        if both_broadcastable
        else find_hot_keys(union_by_name(left.select(*on), right.select(*on)), on)
    )
    if hot_keys is None:
        return join_on(left, right, on, "full")
    hot_keys = broadcast(hot_keys.select(*on))
    cold_left, cold_right = (
        join_on(side, hot_keys, on, "anti") for side in (left, right)
    )
    hot_left, hot_right = (
        materialize(join_on(side, hot_keys, on, "semi")) for side in (left, right)
    )
    unmatched = (
        join_on(side, broadcast(other_side.select(*on).distinct()), on, "anti")
        for side, other_side in ((hot_left, hot_right), (hot_right, hot_left))
    )
    return union_by_name(
        join_on(cold_left, cold_right, on, "full"),
        many_to_many_join(hot_left, hot_right, on),
        *unmatched,
    )
