"""Exact and near-duplicate line removal across a corpus, implemented entirely in Spark SQL.

Each line is tokenized into a set of lowercase words, split on spaces, tabs and carriage returns. A line is removed if
its Jaccard similarity to any earlier line meets the threshold, whether or not that earlier line is also removed. Lines
are ordered by ``doc_id`` and then by line number.

The similarity join is exact (Xiao et al., 2008; the bitmap filter is from Sandes et al., 2020). It uses prefix
filtering: with words sorted globally by ascending frequency, two similar lines must share one word within a short
prefix, two words within a prefix one word longer, and so on (Wang, Li and Feng, 2012). A rare word is a join key by
itself. A frequent word is combined with a line-length band and subsequent words until the composite key is expected to
be selective, which avoids comparing all pairs of templated lines. The filters operate on hash slots, where collisions
can only add candidates. Verification compares the actual words. A line's size is its number of distinct 64-bit word
hashes.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, get

from reachline.functions.sql import exprs, is_one_of, literal
from reachline.llm.frames import (
    validate_fraction,
    session_setting,
    store,
    materialize_result,
    unique_column_name,
)
from reachline.operators.joins import (
    find_hot_keys,
    lookup_join,
    many_to_many_join,
    get_max_slices,
    get_min_slice_rows,
    union_by_name,
)
from reachline.scratch import new_scratch_path

_SPLIT_LINES_EXPR = r"split(text, '\n')"

# Tolerance that prevents floating-point error from rounding an integer bound the wrong way.
_EPSILON = 1e-9

# A word's sort key packs its frequency level (the scaled logarithm of its slot's count) above the slot bits.
_MIN_SLOT_BITS = 14
_SLOT_BITS = 22
_LEVELS_PER_DOUBLING = 3

# With this seed, a count-min sketch maps a small integer to the counter at that index. This only affects performance.
_IDENTITY_SEED = -397818119
_SKETCH_HEADER_BYTES = 28

# Number of words to unroll. Spark interprets lambdas per element, but generates code for an unrolled expression.
_UNROLLED_WORDS = 80

# Thresholds on the expected lines per key. Above the first, the key gets a line-length band. Above the second, it is
# extended with more words, subject to the per-line cost limits below.
_GROUP, _CROWD = 128, 2048
_MAX_KEY_WORDS, _MAX_KEYS_PER_LINE = 4, 1024


def remove_duplicate_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove duplicate lines from each ``text``, and add ``n_lines`` (the original count) and ``n_removed``.

    All input rows are returned. Blank lines are never removed, and a null text stays null with a line count of zero.
    Rows with a null ``doc_id`` cannot be ordered and are excluded from deduplication. Rows with the same id and text
    are treated as one document and get the same result; different texts with the same id are ordered by hash. Existing
    ``n_lines`` and ``n_removed`` columns are overwritten and other columns are preserved. Texts and lines are never
    truncated, and empty input gives empty output.
    """
    spark = documents.sparkSession
    dups_col = unique_column_name(documents, "found")
    # The JVM lowercases non-ASCII text several times faster than the ICU library.
    with session_setting(spark, "spark.sql.icu.caseMappings.enabled", "false"):
        duplicates = materialize_result(
            spark, lambda: find_duplicate_lines(documents, threshold)
        )
    same_document = F.expr(
        f"doc_id = {dups_col}.doc_id AND xxhash64(text) = {dups_col}.text_hash"
    )
    # Bind the lines to a lambda variable so the text is split once rather than once per retained line.
    retained_lines = f"transform(array_except(sequence(0, size(lines) - 1), {dups_col}.numbers), number -> lines[number])"
    deduped_text = rf"transform(array(split(text, '\n')), lines -> array_join({retained_lines}, '\n'))[0]"
    output_exprs = {
        "text": f"if({dups_col} IS NULL, text, {deduped_text})",
        "n_lines": r"coalesce(octet_length(text) - octet_length(replace(text, '\n')) + 1L, 0)",
        "n_removed": f"coalesce(array_size({dups_col}.numbers), 0L)",
    }
    # Use a hash join to avoid sorting the texts. The build side has at most one small row per text in the partition.
    joined = documents.join(
        duplicates.selectExpr(f"struct(*) AS {dups_col}").hint("shuffle_hash"),
        same_document,
        "left",
    )
    return joined.withColumns(
        {name: F.expr(expr) for name, expr in output_exprs.items()}
    ).drop(dups_col)


def find_duplicate_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the zero-based ``numbers`` of lines similar to an earlier line, per ``doc_id`` and ``text_hash``."""
    validate_fraction("threshold", threshold)
    texts = documents.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "text"
    )
    n_slots = 1 << min(max(texts.count().bit_length() + 2, _MIN_SLOT_BITS), _SLOT_BITS)
    signatures = _compute_signatures(_explode_lines(texts), n_slots, threshold)
    path = new_scratch_path(texts.sparkSession, "signatures")
    # Arrays are several times cheaper to write as ORC than as Parquet.
    signatures.write.orc(path, compression="none")
    signatures = texts.sparkSession.read.schema(signatures.schema).orc(path)
    n_lines = signatures.count()
    distinct = signatures.filter("size > 0")
    index = _PrefixIndex(threshold, n_lines)
    entries = store(_find_candidate_entries(distinct, index))
    repeated_lines = distinct.filter("count > 1")
    occurrences = store(
        _with_first_occurrence(
            _fetch_line_occurrences(
                texts, repeated_lines, entries.select("a.*"), n_lines
            ),
            repeated_lines,
        )
    )
    near_duplicates = _find_near_duplicate_lines(
        entries, occurrences.filter("line IS NOT NULL").drop("place"), index
    )
    duplicates = (
        occurrences.filter("first < place")
        .select("place")
        .union(near_duplicates)
        .select("place.*")
    )
    return duplicates.groupBy("doc_id", "text_hash").agg(
        *exprs("collect_set(line_number) AS numbers")
    )


def _tokenize_line(line: str) -> str:
    """Return SQL that splits a line into lowercase words. Consecutive separators produce empty tokens."""
    normalized = rf"if(contains({line}, '\t') OR contains({line}, '\r'), translate({line}, '\t\r', '  '), {line})"
    return f"split(lower({normalized}), ' ')"


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per ``line``, with its position (``place``) and two hashes that together identify equal lines."""
    lines = texts.selectExpr(
        "doc_id", "text_hash", f"posexplode({_SPLIT_LINES_EXPR}) AS (line_number, line)"
    )
    position = "struct(doc_id, text_hash, line_number) AS place"
    return lines.selectExpr(
        position, "xxhash64(line) AS line_id", "crc32(line) AS checksum", "line"
    )


def _build_slot_sort_keys(distinct: DataFrame, n_slots: int) -> Column:
    """Build an array of keys that sort slots by ascending frequency. It takes at most 16 MB for any vocabulary."""
    # The always-true condition stops Spark from pruning two columns, which would prevent shuffle reuse.
    occurrences = distinct.selectExpr(
        "explode_outer(if(count > 0 AND doc_id IS NOT NULL, slots, NULL)) AS slot"
    )
    # A sketch of depth 1 is a plain array of counters, several times faster than a groupBy. Build one per core.
    sketch = occurrences.coalesce(
        distinct.sparkSession.sparkContext.defaultParallelism
    ).selectExpr(
        f"array(count_min_sketch(slot & {n_slots - 1}, {literal(2 / n_slots)}, 0.25D, {_IDENTITY_SEED})) AS sketches"
    )
    count = (
        f"conv(hex(substr(sketch, {_SKETCH_HEADER_BYTES} + 8 * slot + 1, 8)), 16, 10)"
    )
    sort_key = f"shiftleft(int({_LEVELS_PER_DOUBLING} * log2(double({count}) + 1)), {_SLOT_BITS}) | slot"
    sort_keys = f"transform(sequence(0, {n_slots - 1}), slot -> {sort_key})"
    return sketch.selectExpr(f"transform(sketches, sketch -> {sort_keys})[0]").scalar()


def _compute_signatures(lines: DataFrame, n_slots: int, threshold: float) -> DataFrame:
    """Compute each distinct line's ``count``, first ``doc_id``, 128-bit parity bitmap and prefix of rarest words."""

    def build_parity_expr(bit_template: str) -> str:
        unrolled = (
            f"coalesce({bit_template.format(slot=f'get(slots, {i})')}, 0L)"
            for i in range(_UNROLLED_WORDS)
        )
        remaining = f"slice(slots, {_UNROLLED_WORDS + 1}, size(slots))"
        return f"{' ^ '.join(unrolled)} ^ aggregate({remaining}, 0L, (bits, slot) -> bits ^ {bit_template.format(slot='slot')})"

    # Hashes are cheaper to deduplicate than strings. With ANSI mode off, the cast keeps the low 32 bits of each.
    word_hashes = f"transform({_tokenize_line('line')}, word -> xxhash64(word))"
    with session_setting(lines.sparkSession, "spark.sql.ansi.enabled", "false"):
        lines = lines.selectExpr(
            "*",
            f"array_except({word_hashes}, array(xxhash64('')))::ARRAY<INT> AS slots",
        )
    # Lines are tokenized only once: the slot counts and the signatures both reuse this aggregation's shuffle.
    distinct = lines.groupBy("line_id", "slots").agg(
        *exprs("count(*) AS count", "min(place.doc_id) AS doc_id")
    )
    # Reference the lookup table only once, so Spark reads it in place instead of copying it into every row.
    sort_keys = f"sort_array(transform(slots, slot -> coalesce(table[slot & {n_slots - 1}], 0)))"
    return distinct.withColumn(
        "table", _build_slot_sort_keys(distinct, n_slots)
    ).selectExpr(
        "line_id",
        "size(slots) AS size",
        "count",
        "doc_id",
        f"{build_parity_expr('shiftleft(1L, {slot})')} AS folded_bits",
        f"{build_parity_expr('shiftleft({slot} >> 6 & 1L, {slot})')} AS high_bits",
        f"slice({sort_keys}, 1, size(slots) - {_min_overlap(threshold, 'size(slots)')} + {_MAX_KEY_WORDS}) AS prefix",
    )


def _min_overlap(threshold: float, size: str = "size") -> str:
    """Return SQL for the minimum word overlap, and thus minimum size, of any match for a line of ``size`` words."""
    return f"int(ceil({literal(threshold - _EPSILON)} * {size}))"


class _PrefixIndex:
    """Inverted prefix index over materialized signatures, with filters for candidate pairs."""

    def __init__(self, threshold: float, n_lines: int):
        self.threshold = threshold
        levels = (
            int(_LEVELS_PER_DOUBLING * math.log2(n))
            for n in (min(_GROUP, _CROWD), _CROWD, n_lines + 1)
        )
        self._banded, self._crowded, self._everywhere = levels

    def entries(self, lines: DataFrame) -> DataFrame:
        """Return one index entry per line and join ``key``.

        ``left`` is the maximum possible overlap, assuming the key's words are the first shared ones. A pair is joined
        in the length band of its shorter line. Key extension depends only on the band and the words, so both lines
        extend a key identically.
        """
        t = self.threshold
        line_cols = ["line_id", "doc_id", "size", "folded_bits", "high_bits"]
        df = lines.selectExpr(
            *line_cols, "prefix", f"size - {_min_overlap(t)} AS misses"
        )
        df = df.selectExpr(
            "*", "posexplode(slice(prefix, 1, misses + 1)) AS (skipped, code)"
        )
        df = df.selectExpr("*", f"shiftright(code, {_SLOT_BITS}) AS crowd")
        size_bounds = (
            "size - misses",
            f"least(size, (size - skipped) * {literal((1 + t) / t + _EPSILON)} - size)",
        )
        bands = f"sequence({', '.join(f'int(2 * log2({size}) + 1e-6)' for size in size_bounds)}, 1)"
        df = df.selectExpr(
            "*", f"explode_outer(if(crowd > {self._banded}, {bands}, NULL)) AS band"
        )
        df = df.selectExpr(
            "*",
            f"code & {(1 << _SLOT_BITS) - 1} | coalesce(band, 0) << {_SLOT_BITS} AS key",
        )
        max_key_lengths = ", ".join(str(self._longest_key(band)) for band in range(62))
        for n_words in range(1, _MAX_KEY_WORDS):
            should_extend = f"crowd > {self._crowded} AND {n_words} < array({max_key_lengths})[band]"
            next_words = f"if({should_extend}, slice(prefix, {n_words} + skipped + 1, misses - skipped + 1), NULL)"
            df = df.selectExpr(
                "*", f"posexplode_outer({next_words}) AS (gap, word)"
            ).selectExpr(
                *line_cols,
                "prefix",
                "misses",
                "band",
                "skipped + coalesce(gap, 0) AS skipped",
                "if(word IS NULL, key, xxhash64(key, word)) AS key",
                f"crowd + least(shiftright(word, {_SLOT_BITS}) - {self._everywhere}, 0) AS crowd",
            )
        # These columns are never null. Making them non-nullable lets Spark skip null checks in every join comparison.
        non_null_cols = (
            f"coalesce({name}, 0) AS {name}" for name in ("key", *line_cols, "left")
        )
        return df.selectExpr("*", "size - skipped AS left").selectExpr(*non_null_cols)

    def may_match(self) -> Column:
        """Return the bitmap, length and positional filters for entries ``a`` and ``b`` with the same key."""
        t = self.threshold
        folded_xor = "(a.folded_bits ^ b.folded_bits)"
        high_xor = "(a.high_bits ^ b.high_bits)"
        max_distance = (
            f"{literal((1 - t) / (1 + t) + _EPSILON)} * (double(a.size) + b.size)"
        )
        # A looser, integer-only bound rejects most pairs early.
        coarse_bound = (
            f"a.size >> {int(math.log2(t / max(1 - t, 1e-6)))}" if t >= 0.5 else "64"
        )
        return F.expr(
            f"bit_count({folded_xor}) <= {coarse_bound} AND bit_count({folded_xor} ^ {high_xor}) + bit_count({high_xor}) <= {max_distance}"
            f" AND least(a.size, b.size) >= {literal(t - _EPSILON)} * greatest(a.size, b.size)"
            f" AND least(a.left, b.left) >= {literal(t / (1 + t) - _EPSILON)} * (a.size + b.size)"
        )

    def _longest_key(self, band: int) -> int:
        """Return the maximum number of words per key in a length band. Line size doubles every two bands.

        The result is bounded by the band's minimum overlap and by the limit on keys per line.
        """
        min_size = int(2 ** (band / 2))
        max_size = int(2 ** ((band + 1) / 2) / self.threshold)
        misses = int((1 - self.threshold) * max_size)
        overlap = math.ceil((self.threshold - _EPSILON) * min_size)
        lengths = range(2, min(overlap, _MAX_KEY_WORDS) + 1)
        return max(
            (n for n in lengths if math.comb(misses + n, n) <= _MAX_KEYS_PER_LINE),
            default=1,
        )


def _find_candidate_entries(lines: DataFrame, index: _PrefixIndex) -> DataFrame:
    """Find the index entries that may match another line.

    Each row has the entry as ``a``, the number of candidates for its ``key`` as ``n``, and that key's candidate from
    the earliest document as ``b``. The semi-join stops at an entry's first match. Entries with a hot key, one too
    large for a single task, bypass the filters.
    """
    entries = index.entries(lines)
    entry_struct = "struct(doc_id, line_id, size, folded_bits, high_bits, left)"
    hot_keys = find_hot_keys(lines, ["key"], expand=index.entries)
    regular_entries = (
        entries
        if hot_keys is None
        else entries.join(broadcast(hot_keys), "key", "anti")
    )
    # Reference every column on both sides of the self-join so they can reuse one shuffle.
    is_different_line = "a.line_id != b.line_id OR a.doc_id != b.doc_id"
    join_condition = (
        F.expr("a.key = b.key") & index.may_match() & F.expr(is_different_line)
    )
    candidates = regular_entries.alias("a").join(
        regular_entries.alias("b"), join_condition, "semi"
    )
    candidates = candidates.selectExpr("key", f"{entry_struct} AS a")
    candidates = candidates.selectExpr(
        "*",
        "min(a) OVER (PARTITION BY key) AS b",
        "count(*) OVER (PARTITION BY key) AS n",
    )
    if hot_keys is None:
        return candidates
    hot_entries = entries.join(broadcast(hot_keys), "key", "semi").selectExpr(
        "key", f"{entry_struct} AS a"
    )
    return candidates.union(
        hot_entries.join(
            broadcast(hot_entries.groupBy("key").agg(*exprs("min(a)", "count(*)"))),
            "key",
        )
    )


def _fetch_line_occurrences(
    texts: DataFrame, repeated_lines: DataFrame, candidates: DataFrame, n_lines: int
) -> DataFrame:
    """Rescan the texts for all occurrences of the given lines, including the ``line`` text only for ``candidates``.

    Lines are filtered with a bitmap of at most 32 MB instead of a join. False positives are harmless.
    """
    n_cells = 1 << min((n_lines // 8).bit_length(), _SLOT_BITS)
    cell = f"int(line_id >> 6 & {n_cells - 1})"
    shift = "int(line_id & 62)"
    bitmasks = texts.sparkSession.range(n_cells).selectExpr(
        "int(id) AS cell", "0L AS bits"
    )
    for lines, flag in ((repeated_lines, 1), (candidates, 2)):
        bitmasks = bitmasks.union(
            lines.selectExpr(cell, f"shiftleft({flag}L, {shift})")
        )
    cells = bitmasks.groupBy("cell").agg(*exprs("bit_or(bits) AS bits"))
    bitmap = store(
        cells.selectExpr("sort_array(collect_list(struct(cell, bits))).bits AS bits")
    ).scalar()
    flagged = _explode_lines(texts).withColumn("bits", get(bitmap, F.expr(cell)))
    return flagged.filter(
        rf"bits >> {shift} & 3 != 0 AND line RLIKE '[^ \t\r]'"
    ).selectExpr(
        "place",
        "line_id",
        "checksum",
        f"if(bits >> {shift} & 2 != 0, line, NULL) AS line",
    )


def _with_first_occurrence(lines: DataFrame, repeated_lines: DataFrame) -> DataFrame:
    """Add the position of each line's ``first`` occurrence, keeping the ``line`` text on only one row per line.

    A single window does both, except for the few hot lines with too many duplicates for one task, which are aggregated.
    """
    spark = lines.sparkSession
    line_keys = ["line_id", "checksum"]
    hot_lines = repeated_lines.select("line_id", "count").filter(
        f"count > {get_min_slice_rows(spark)}"
    )
    hot_ids = [
        line_id
        for line_id, _ in hot_lines.orderBy(desc("count")).take(get_max_slices(spark))
    ]
    lines = store(lines) if hot_ids else lines
    is_hot = is_one_of("line_id", hot_ids)
    window = (
        "OVER (PARTITION BY line_id, checksum ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    occurrences = lines.filter(f"NOT {is_hot}").selectExpr(
        "line_id",
        "place",
        f"first(place) {window} AS first",
        f"if(row_number() {window} = 1, line, NULL) AS line",
    )
    if not hot_ids:
        return occurrences
    first_occurrences = (
        lines.filter(is_hot)
        .groupBy(*line_keys)
        .agg(*exprs("min(place) AS first", "any_value(line) AS line"))
    )
    hot_occurrences = (
        lines.filter(is_hot)
        .drop("line")
        .join(broadcast(first_occurrences.drop("line")), line_keys)
    )
    return union_by_name(occurrences, first_occurrences, hot_occurrences).drop(
        "checksum"
    )


def _find_near_duplicate_lines(
    entries: DataFrame, line_texts: DataFrame, index: _PrefixIndex
) -> DataFrame:
    """Return the ``first`` position of each line that is similar to an earlier line.

    One match is enough to mark a duplicate, so each line is first compared with the earliest line for each of its keys.
    This resolves most of a cluster in linear time. Only the remaining lines are compared with all their earlier
    candidates, using a salted join.
    """
    is_earlier_candidate = index.may_match() & F.expr(
        "b.doc_id <= a.doc_id AND b.line_id != a.line_id"
    )
    resolved = store(
        _verify_candidate_pairs(
            entries.filter(is_earlier_candidate), line_texts, index.threshold
        )
    )
    other_entries = entries.filter("n > 2 AND a.line_id != b.line_id").select(
        "key", "a"
    )
    unresolved = store(
        other_entries.join(resolved, F.expr("a.line_id = line_id"), "anti")
    )
    candidate_pairs = many_to_many_join(
        unresolved, other_entries.toDF("key", "b"), ["key"]
    )
    return resolved.union(
        _verify_candidate_pairs(
            candidate_pairs.filter(is_earlier_candidate), line_texts, index.threshold
        )
    ).select("first")


def _verify_candidate_pairs(
    candidates: DataFrame, line_texts: DataFrame, threshold: float
) -> DataFrame:
    """Return the later line of each pair ``(a, b)`` whose exact Jaccard similarity meets the threshold."""
    pairs = store(
        candidates.selectExpr(
            "a.line_id", "b.line_id AS other_id", "a.size + b.size AS both_sizes"
        ).distinct()
    )
    other_texts = line_texts.selectExpr(
        "line_id AS other_id", "first AS other_first", "line AS other_line"
    )
    joined = lookup_join(
        pairs.join(line_texts, "line_id"),
        other_texts,
        on=["other_id"],
        how="inner",
        probe=pairs,
    )
    overlap = f"size(array_remove(array_intersect({_tokenize_line('line')}, {_tokenize_line('other_line')}), ''))"
    is_similar = f"{overlap} >= {literal(threshold / (1 + threshold))} * both_sizes - {literal(_EPSILON)}"
    later_line_cols = (
        "if(first > other_first, line_id, other_id) AS line_id",
        "greatest(first, other_first) AS first",
    )
    return joined.filter(is_similar).selectExpr(*later_line_cols)
