"""Banded edit distance between two sequences of hashes."""

import numpy as np

_ABSENT, _REPEATED = -1, -2
_COLUMNS_PER_SHIFT = 64


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``.

    The band is initially sized from the number of unmatched elements and is doubled as needed (Ukkonen,
    1985), so long, similar sequences are cheap to compare.
    """
    if not len(a) or not len(b):
        return len(a) + len(b) <= max_edits
    symbols, first_positions, counts = np.unique(
        a, return_index=True, return_counts=True
    )
    symbol_idx = np.searchsorted(symbols, b).clip(max=len(symbols) - 1)
    is_shared = symbols[symbol_idx] == b
    n_shared = np.minimum(
        counts, np.bincount(symbol_idx[is_shared], minlength=len(symbols))
    ).sum()
    lower_bound = max(len(a), len(b)) - int(n_shared)
    match_rows = np.where(
        is_shared,
        np.where(counts[symbol_idx] > 1, _REPEATED, first_positions[symbol_idx]),
        _ABSENT,
    )
    while lower_bound <= max_edits:
        band = min(2 * lower_bound + 16, max_edits)
        if _banded_edit_distance(a, b, match_rows.tolist(), band) <= max_edits:
            return True
        lower_bound = band + 1
    return False


def _banded_edit_distance(
    a: np.ndarray, b: np.ndarray, match_rows: list[int], band: int
) -> int:
    """Return an upper bound on the edit distance, which is exact if the distance is at most ``band``.

    Each column of the DP matrix is encoded as bit vectors ``vp`` and ``vn`` of positive and negative vertical deltas
    (Myers, 1999). They cover only rows ``top`` to ``bottom``, and ``top_score`` is the value just above that range.
    ``match_rows`` maps each element of ``b`` to its index in ``a``, or to ``_ABSENT`` or ``_REPEATED``.
    """
    top = bottom = top_score = vp = vn = 0
    for start in range(0, len(b), _COLUMNS_PER_SHIFT):
        end = min(start + _COLUMNS_PER_SHIFT, len(b))
        n_dropped = max(start - band, 0) - top
        n_added = min(end + band, len(a)) - bottom
        vp |= ((1 << n_added) - 1) << (bottom - top)
        dropped_mask = (1 << n_dropped) - 1
        top_score += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + end
            - start
        )
        vp = vp >> n_dropped
        vn = vn >> n_dropped
        top = top + n_dropped
        bottom = bottom + n_added
        band_mask = (1 << (bottom - top)) - 1
        for column in range(start, end):
            row = match_rows[column]
            if top <= row < bottom:
                match_mask = 1 << (row - top)
            elif row == _REPEATED:
                match_mask = int.from_bytes(
                    np.packbits(
                        a[top:bottom] == b[column], bitorder="little"
                    ).tobytes(),
                    "little",
                )
            else:
                match_mask = 0
            diag_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            horiz_pos = (vn | ~(diag_zero | vp)) << 1 | 1
            vp = ((vp & diag_zero) << 1 | ~(diag_zero | horiz_pos)) & band_mask
            vn = horiz_pos & diag_zero & band_mask
    return top_score + vp.bit_count() - vn.bit_count()
