"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikálek, 2011).

The first pass classifies each block independently by length, stop-word density and link density. The second pass
resolves undecided blocks, mostly short ones, from their nearest good or bad neighbours.

The first pass also uses markup. Obvious menus, footers, ads, forms and comments are bad, and an article's boundaries
count as good neighbours for its blocks. Blocks under an ambiguous class, id or role are penalized only if most of the
page's text is elsewhere. If no block is good on its own, as with short paragraphs or a language with no stop-word
list, the classifier falls back to the page's longest run of sentences.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import compress, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from reachline.llm.frames import map_texts
from reachline.llm.html_blocks import CONTENT, FURNITURE, Block, parse_blocks

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he in is it not of on or she that the their they this to was
    we were which will with you
    à au avec ce dans de des du elle en est et il la le les mais ne nous par pas plus pour que qui se son sur un une
    als auch auf das dem den der die ein eine er es für ich im ist mit nach nicht sich sie sind und von war wie zu
    al como con del el las lo los más no para pero por su una y""".split()
)

GOOD = "good"
NEARLY_GOOD = "nearly good"
SHORT = "short"
BAD = "bad"

# Sentence-ending punctuation in the major scripts, optionally followed by a closing quote or bracket.
_SENTENCE_END_PATTERN = re.compile(r"[.!?…。！？؟۔।][\"'”’»)\]]?\Z")


@dataclass(frozen=True)
class BlockRules:
    """Block thresholds. Lengths are in characters; stop-word density is per word and link density per character."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.15
    high_stop_density: float = 0.2
    max_link_density: float = 0.2
    max_article_link_density: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS


DEFAULT_BLOCK_RULES = BlockRules()


def extract_main_text(
    pages: DataFrame, rules: BlockRules = DEFAULT_BLOCK_RULES
) -> DataFrame:
    """Add ``text``, the main content of the full ``html`` with one block per line, and ``n_chars`` in code points.

    Character references are decoded and whitespace within a block is collapsed. A page that is null, empty or has no
    good block produces an empty string, and malformed markup is parsed on a best-effort basis. Rows are processed
    independently, so duplicates are preserved and empty input returns no rows. Existing columns with these names are
    replaced and all others are preserved.
    """
    return map_texts(
        pages,
        "text string, n_chars bigint",
        lambda: partial(_extract_chunk, rules),
        "html",
    )


def classify_blocks(
    blocks: list[Block], rules: BlockRules = DEFAULT_BLOCK_RULES
) -> list[bool]:
    """Return whether each block of a page belongs to its main text."""
    mask = _filter_ambiguous_blocks(
        blocks, [_is_content_candidate(block, rules) for block in blocks]
    )
    labels = [
        _classify_context_free(block, rules) if eligible else BAD
        for block, eligible in zip(blocks, mask)
    ]
    article_labels = {
        label for block, label in zip(blocks, labels) if block.part == CONTENT
    }
    if GOOD in article_labels:
        labels = [
            label if block.part == CONTENT else BAD
            for block, label in zip(blocks, labels)
        ]
    elif GOOD not in labels and article_labels <= {BAD}:
        for i in _find_longest_prose_run(blocks, mask, rules):
            labels[i] = GOOD if _SENTENCE_END_PATTERN.search(blocks[i].text) else SHORT
    preceding = _get_preceding_labels(blocks, labels)
    following = _get_preceding_labels(blocks[::-1], labels[::-1])[::-1]
    return [
        _classify_in_context(*context)
        for context in zip(blocks, labels, preceding, following)
    ]


def _extract_chunk(rules: BlockRules, pages: pa.Array) -> tuple[list[str], list[int]]:
    texts = []
    for page in pages.to_pylist():
        blocks = list(parse_blocks(page))
        texts.append(
            "\n".join(
                block.text
                for block, is_main in zip(blocks, classify_blocks(blocks, rules))
                if is_main
            )
        )
    return texts, list(map(len, texts))


def _is_content_candidate(block: Block, rules: BlockRules) -> bool:
    if block.part == CONTENT:
        return block.link_density <= rules.max_article_link_density
    return (
        block.part != FURNITURE
        and block.link_density <= rules.max_link_density
        and "©" not in block.text
    )


def _filter_ambiguous_blocks(
    blocks: list[Block], candidate_mask: list[bool]
) -> list[bool]:
    """Keep ambiguous blocks only if they hold most of the candidate text and are not outside an article with a body."""
    candidates = list(compress(blocks, candidate_mask))
    mostly_ambiguous = (
        sum(len(block.text) * (1 if block.is_doubtful else -1) for block in candidates)
        > 0
    )
    has_body = any(
        block.part == CONTENT and not block.is_heading for block in candidates
    )
    return [
        eligible
        and (
            not block.is_doubtful
            or mostly_ambiguous
            and (block.part == CONTENT or not has_body)
        )
        for block, eligible in zip(blocks, candidate_mask)
    ]


def _find_longest_prose_run(
    blocks: list[Block], candidate_mask: list[bool], rules: BlockRules
) -> list[int]:
    """Return the indices of the run of candidate blocks with the most sentence text, if it reaches ``long_length``."""

    def count_prose_chars(run: list[int]) -> int:
        return sum(
            len(blocks[i].text)
            for i in run
            if _SENTENCE_END_PATTERN.search(blocks[i].text)
        )

    runs = [
        list(run)
        for eligible, run in groupby(range(len(blocks)), candidate_mask.__getitem__)
        if eligible
    ]
    return max(
        (run for run in runs if count_prose_chars(run) >= rules.long_length),
        key=count_prose_chars,
        default=[],
    )


def _classify_context_free(block: Block, rules: BlockRules) -> str:
    if len(block.text) < rules.short_length:
        return SHORT
    words = block.text.lower().split(" ")
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    # In an article, a block without stop words is more likely a table, code or another language than boilerplate.
    return (
        NEARLY_GOOD
        if stop_density >= rules.low_stop_density or block.part == CONTENT
        else BAD
    )


def _get_preceding_labels(blocks: list[Block], labels: list[str]) -> list[str]:
    """Return the nearest preceding good or bad label for each block.

    Article blocks only consider other article blocks, so an embedded ad does not affect the text around it.
    """
    preceding_labels = []
    page_label = BAD
    article_label = GOOD
    for block, label in zip(blocks, labels):
        preceding_labels.append(article_label if block.part == CONTENT else page_label)
        if label in (GOOD, BAD):
            page_label = label
            article_label = label if block.part == CONTENT else article_label
    return preceding_labels


def _classify_in_context(
    block: Block, label: str, prev_label: str, next_label: str
) -> bool:
    if label in (GOOD, BAD):
        return label == GOOD
    if label == NEARLY_GOOD or block.part == CONTENT:
        return GOOD in (prev_label, next_label)
    return next_label == GOOD and (prev_label == GOOD or block.is_heading)
