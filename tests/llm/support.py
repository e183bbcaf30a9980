"""Helpers for building small test corpora. All texts, addresses and insults in this directory are synthetic."""

import random

from pyspark.sql import DataFrame

from reachline.session import create_small_df

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def vocabulary(size: int, syllables=SYLLABLES, seed: int = 0) -> list[str]:
    rng, words = random.Random(seed), {}
    while len(words) < size:
        words["".join(rng.choices(syllables, k=rng.randint(1, 4)))] = None
    return list(words)


WORDS = vocabulary(3000)


def sample_words(rng: random.Random, n_words: int, words=WORDS) -> list[str]:
    """Sample words from a Zipf-like distribution, where a few are very common and most are rare."""
    return [words[int(len(words) ** rng.random()) - 1] for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[index : index + n_deleted] = rng.choices(WORDS, k=n_inserted)
    return words


def make_documents_df(spark, rows) -> DataFrame:
    return create_small_df(spark, "doc_id bigint, text string", rows)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
