"""Banded edit distance and alignment algorithms."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.llm.batches import lengths_to_offsets

# A batch of texts: their concatenated code points, and the length of each text.
Texts = tuple[np.ndarray, np.ndarray]

# The largest distance limit for batched comparison, and the number of columns per strip.
SHARED_LIMIT, STRIP_COLUMNS = 254, 96

# Upper bound on how far a strip can extend past either end of its text.
PADDING = 2 * (SHARED_LIMIT + STRIP_COLUMNS)


def bounded_edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> int:
    """Return the Levenshtein distance between two code point arrays, capped at `limit + 1`.

    Uses Myers' bit-parallel recurrence on a diagonal band (Hyyrö, 2003). One bit vector holds the
    `2 * limit + 1` cells of a column, and shifts down one row per column. In the paper's notation,
    `vp`/`vn` and `hp`/`hn` mark positive/negative vertical and horizontal deltas, and `d0` marks
    zero diagonal deltas.
    """
    length_diff = len(left) - len(right)
    distance = abs(length_diff)
    if distance > limit:
        return limit + 1
    left, right = _strip_common_prefix(left, right)
    rows, columns = (
        trimmed.tolist() for trimmed in _strip_common_prefix(left[::-1], right[::-1])
    )

    band_mask = (2 << 2 * limit) - 1
    target_bit = 1 << (limit + length_diff)
    high_bit = 1 << 2 * limit
    vn = (1 << limit) - 1
    vp = band_mask ^ vn
    # Maps each character to a bitmask of its rows in the band and the column of the last update.
    match_masks: dict[int, tuple[int, int]] = {}
    for column in range(-limit, len(columns)):
        if column + limit < len(rows):
            bits, last_column = match_masks.get(rows[column + limit], (0, column))
            match_masks[rows[column + limit]] = (
                bits >> (column - last_column) | high_bit,
                column,
            )
        if column < 0:
            continue
        bits, last_column = match_masks.get(columns[column], (0, column))
        eq = bits >> (column - last_column)
        d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask
        distance += not d0 & target_bit
        if distance > limit:
            break
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vn = d0 >> 1 & hp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
    return distance


def is_within_distance(left: np.ndarray, right: np.ndarray, limit: int) -> bool:
    """Return whether the edit distance is at most `limit`.

    Narrow bands are tried first, so long, similar texts are cheap to compare.
    """
    band_limit = 64
    while band_limit < limit:
        if bounded_edit_distance(left, right, band_limit) <= band_limit:
            return True
        band_limit *= 4
    return bounded_edit_distance(left, right, limit) <= limit


def batch_is_within_distance(
    left: Texts, right: Texts, limits: np.ndarray
) -> np.ndarray:
    """Evaluate `is_within_distance` for a batch of text pairs, each with its own limit.

    The bands of all pairs are packed into one integer, so each step of the recurrence advances them
    all. A band covers the `limit + 1` diagonals from which the final cell is still reachable.
    Resolved pairs are removed after each strip of columns.
    """
    (rows, left_lengths), (columns, right_lengths) = left, right
    row_offsets = lengths_to_offsets(left_lengths)
    column_offsets = lengths_to_offsets(right_lengths)
    length_diffs = left_lengths - right_lengths
    distances = np.abs(length_diffs)
    for pair in np.flatnonzero(limits > SHARED_LIMIT):
        left_text = rows[row_offsets[pair] : row_offsets[pair + 1]]
        right_text = columns[column_offsets[pair] : column_offsets[pair + 1]]
        if not is_within_distance(left_text, right_text, int(limits[pair])):
            distances[pair] = limits[pair] + 1

    pairs = np.flatnonzero((distances <= limits) & (limits <= SHARED_LIMIT))
    cells = np.arange((limits[pairs].max(initial=0) + 9) // 8 * 8)
    origins = (limits - length_diffs) // 2
    vn = cells < origins[pairs, None]
    target_bits = cells == (origins + length_diffs)[pairs, None]
    state = np.packbits(
        [vn, ~vn & (cells < cells[-1]), target_bits], axis=2, bitorder="little"
    )
    min_dtype = np.min_scalar_type(max(rows.max(initial=0), columns.max(initial=0)))
    rows, columns = (
        np.pad(codes.astype(min_dtype), PADDING) for codes in (rows, columns)
    )
    column = 0
    while len(pairs):
        row_strips = _extract_strips(
            rows, row_offsets, pairs, column - origins[pairs], len(cells) - 1
        )
        column_strips = _extract_strips(columns, column_offsets, pairs, column, 0)
        eq = (
            sliding_window_view(row_strips, len(cells), axis=1)
            == column_strips[:, :, None]
        )
        eq = np.packbits(eq, bitorder="little").view(f"V{len(cells) // 8}")
        distances[pairs] += _advance_bands(state, eq.reshape(len(pairs), -1).T.copy())
        column += STRIP_COLUMNS
        is_active = (distances[pairs] <= limits[pairs]) & (
            column < right_lengths[pairs]
        )
        pairs = pairs[is_active]
        state = state[:, is_active]
    return distances <= limits


def banded_align(
    patterns: np.ndarray,
    lengths: np.ndarray,
    text: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's minimum edit distance to a substring of `text`, and its end offset.

    Pattern i is the first `lengths[i]` codes of row i. Its alignment is restricted to the `width`
    diagonals starting at `starts[i]`. All alignments advance together, one pattern character per
    step. Out-of-range positions are clamped to the first or last code of the text.
    """
    window_offsets = np.arange(width + patterns.shape[1])[:, None]
    windows = text.take(starts + window_offsets, mode="clip")
    gap_costs = np.arange(width, dtype=np.int32)[:, None]
    costs = np.zeros((width, len(starts)), np.int32)
    final_costs = costs.copy()
    for row, pattern_codes in enumerate(np.ascontiguousarray(patterns.T)):
        best = costs + (windows[row : row + width] != pattern_codes)
        np.minimum(best[:-1], costs[1:] + 1, out=best[:-1])
        costs = np.minimum.accumulate(best - gap_costs) + gap_costs
        done = lengths == row + 1
        final_costs[:, done] = costs[:, done]
    return final_costs.min(axis=0), starts + final_costs.argmin(axis=0) + lengths


def _extract_strips(
    codes: np.ndarray,
    offsets: np.ndarray,
    text_idx: np.ndarray,
    start: np.ndarray | int,
    extra_width: int,
) -> np.ndarray:
    """Extract a strip of each selected text from the padded `codes`.

    Positions past the end of a text are zero-filled, which does not affect the distance.
    """
    starts = offsets[text_idx] + start
    width = STRIP_COLUMNS + extra_width
    remaining = np.minimum(offsets[text_idx + 1] - starts, width).astype(np.int16)
    in_bounds = np.arange(width, dtype=np.int16) < remaining[:, None]
    return sliding_window_view(codes, width)[PADDING + starts] * in_bounds


def _advance_bands(state: np.ndarray, match_masks: np.ndarray) -> np.ndarray:
    """Advance the bands over a strip of columns in place, and return each distance's increase.

    `state` holds each band's `vn`, `vp` and target bit vectors as bytes. The top bit of each band
    is reserved for its carry.
    """
    vn, vp, target_bits = (
        int.from_bytes(vector.tobytes(), "little") for vector in state
    )
    _, n_bands, n_bytes = state.shape
    low_bits = int.from_bytes(b"\1".ljust(n_bytes, b"\0") * n_bands, "little")
    carry_shift = 8 * n_bytes - 1
    band_mask, d0_counts = (low_bits << carry_shift) - low_bits, 0
    for column_mask in match_masks:
        eq = int.from_bytes(column_mask.tobytes(), "little")
        d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask
        d0_counts += ((d0 & target_bits) + band_mask) >> carry_shift & low_bits
        d0_shifted = d0 >> 1 & band_mask
        hp = vn | band_mask ^ (d0 | vp)
        vn, vp = d0_shifted & hp, d0 & vp | band_mask ^ (d0_shifted | hp)
    packed = b"".join(
        vector.to_bytes(n_bands * n_bytes, "little") for vector in (vn, vp, d0_counts)
    )
    state[0], state[1], counts = np.frombuffer(packed, np.uint8).reshape(state.shape)
    return len(match_masks) - counts[:, 0]


def _strip_common_prefix(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_length = min(len(left), len(right))
    mismatches = (left[:min_length] != right[:min_length]).nonzero()[0]
    prefix_length = mismatches[0] if len(mismatches) else min_length
    return left[prefix_length:], right[prefix_length:]
