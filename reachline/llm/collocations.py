"""Collocation mining: find frequent phrases whose parts rarely occur separately.

A phrase that occurs ``a`` times is split at each word boundary. If the parts occur ``l`` and ``r`` times, the split
scores ``a * a / (l * r)``, the product of the two conditional probabilities. The phrase gets its minimum split score.
"""

from pyspark.sql import DataFrame

from reachline.functions.sql import exprs
from reachline.llm.frames import store, materialize_result
from reachline.llm.phrase_counts import (
    DEFAULT_SAMPLING,
    SamplingSettings,
    find_frequent_phrases,
)
from reachline.operators.joins import lookup_join
from reachline.operators.running import with_row_number

SCORE_SCALE = 1_000_000


def mine_collocations(
    documents: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    subsumption_percent: int = 50,
    sampling: SamplingSettings = DEFAULT_SAMPLING,
) -> DataFrame:
    """Return each frequent multi-word ``phrase`` per ``lang``, with ``a``, ``l``, ``r``, ``n`` and ``score``.

    The score is in millionths, rounded down with exact arithmetic. Ties between splits go to the first one. ``n`` is
    the language's total word count. A phrase is dropped if a longer frequent phrase containing it occurs at least
    ``subsumption_percent`` percent as often.

    Texts are never truncated and duplicate rows are all counted. A null text is treated as empty and a null ``lang``
    as ``und``. Empty input returns no rows, and other columns are ignored. See ``find_frequent_phrases``.
    """

    def compute_scores() -> DataFrame:
        counts = find_frequent_phrases(documents, min_count, max_words, sampling)
        totals = store(counts.filter("n_words = 0").selectExpr("lang", "count AS n"))
        weakest_splits = _find_weakest_splits(
            store(_drop_subsumed_phrases(counts, subsumption_percent)), counts
        )
        return lookup_join(weakest_splits, totals, on=["lang"], how="inner").select(
            "lang", "phrase", *"alrn", "score"
        )

    return materialize_result(documents.sparkSession, compute_scores)


def get_top_collocations(collocations: DataFrame, n_phrases: int = 2000) -> DataFrame:
    """Return the top ``n_phrases`` per language, with a ``rank`` by descending score and count, then UTF-8 order.

    A histogram of about 220 score buckets per language identifies the candidate buckets, so only those are sorted.
    """
    bucketed = collocations.selectExpr("*", "int(16 * log1p(score)) AS band")
    n_above = (
        "sum(count) OVER (PARTITION BY lang ORDER BY band DESC) - count AS n_above"
    )
    top_buckets = (
        bucketed.groupBy("lang", "band")
        .count()
        .selectExpr("*", n_above)
        .filter(f"n_above < {n_phrases}")
    )
    candidates = lookup_join(
        bucketed,
        store(top_buckets.select("lang", "band")),
        on=["lang", "band"],
        how="semi",
    )
    ranked = with_row_number(candidates, ["lang"], ["-score", "-a", "phrase"], "rank")
    return ranked.filter(f"rank <= {n_phrases}").select(
        "lang", "rank", *collocations.columns[1:]
    )


def _drop_subsumed_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """Drop subsumed phrases. A phrase is never more frequent than its parts, so one-word extensions suffice."""
    subphrases = "array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words))"
    extensions = counts.filter("n_words > 2").selectExpr(
        "lang", f"explode({subphrases}) AS part", "0L", "count"
    )
    phrases = counts.filter("n_words > 1").selectExpr(
        "lang", "phrase", "count AS a", "0L AS longer"
    )
    combined = (
        phrases.union(extensions)
        .groupBy("lang", "phrase")
        .agg(*exprs("max(a) AS a", "max(longer) AS longer"))
    )
    return combined.filter(f"longer = 0 OR 100 * longer < {int(percent)} * a").drop(
        "longer"
    )


def _find_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Find each phrase's lowest-scoring split, looking up both sides in one join. Parts like "the" are hot keys."""
    with_length = phrases.selectExpr("*", "size(split(phrase, ' ')) AS n_words")
    splits = with_length.selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
    parts_expr = "stack(2, true, substring_index(phrase, ' ', cut), false, substring_index(phrase, ' ', cut - n_words))"
    parts = splits.selectExpr(
        "lang", "phrase", "a", "cut", f"{parts_expr} AS (is_left, part)"
    )
    joined = lookup_join(
        parts,
        counts.selectExpr("lang", "phrase AS part", "count"),
        on=["lang", "part"],
        how="inner",
    )
    by_split = joined.repartition("lang", "phrase").groupBy(
        "lang", "phrase", "a", "cut"
    )
    by_split = by_split.agg(
        *exprs("max(if(is_left, count, 0)) AS l", "max(if(is_left, 0, count)) AS r")
    )
    score = f"(a::DECIMAL(38) * a * {SCORE_SCALE}) DIV (l::DECIMAL(38) * r)"
    weakest = by_split.groupBy("lang", "phrase", "a").agg(
        *exprs(f"min(struct({score} AS score, cut, l, r)) AS weakest")
    )
    return weakest.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )
