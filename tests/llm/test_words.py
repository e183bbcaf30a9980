import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reachline.llm.frames import map_texts
from reachline.llm.words import split_unicode_words, shingle_hashes, split_words
from tests.llm.support import make_documents_df, with_extra_columns
from tests.support import executed_plan, collect_sorted_tuples


def make_sliced_string_array(*texts: str) -> pa.Array:
    return pa.array(["before", *texts], pa.large_string())[1:]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB0 .\x00\néÉ語😀", max_size=30), max_size=6))
def test_split_words_matches_regex_and_hashes_consistently(texts):
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("B", "b"))
        for text in texts
    ]
    words = split_words(make_sliced_string_array(*texts))
    tokens = words.strings().to_pylist()
    assert [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == expected
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_split_unicode_words_handles_case_and_punctuation_across_scripts():
    assert split_unicode_words(
        make_sliced_string_array("«ÉTÉ»—Привет，世界")
    ).strings().to_pylist() == ["été", "привет", "世界"]


def test_shingles_do_not_cross_document_boundaries():
    shingles, offsets = shingle_hashes(
        split_words(make_sliced_string_array("a b c d", "", "b c", "x b c d", "b c")), 3
    )
    assert np.diff(offsets).tolist() == [2, 0, 1, 2, 1]
    assert (
        shingles[1] == shingles[4]
        and shingles[2] == shingles[5]
        and len(set(shingles)) == 4
    )


def test_map_texts_processes_full_texts_once_without_shuffle(spark):
    sizes = [3_000_000, 0, 5, 1_500_000, 1_500_000, 7]
    documents_df = make_documents_df(
        spark, [*((size, "x" * size) for size in sizes), (0, None)]
    )

    def compute_lengths(texts: pa.Array) -> tuple:
        return (list(map(len, texts.to_pylist())),)

    mapped_df = map_texts(
        with_extra_columns(documents_df, "SIZE", "a.b"),
        "size bigint",
        lambda: compute_lengths,
    ).filter("size = doc_id")
    assert mapped_df.columns == ["doc_id", "text", "a.b", "size"]
    assert collect_sorted_tuples(mapped_df, "size") == sorted(
        (size,) for size in [*sizes, 0]
    )
    plan = executed_plan(mapped_df.select("size"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
