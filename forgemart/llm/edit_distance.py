"""Column expressions for an edit-distance join: segment keys, a prefilter and exact verification."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    get,
    lit,
    shiftleft,
    split,
    transform,
    when,
    xxhash64,
)

from forgemart.functions.binding import let

# The diagonal bands of all error levels must fit into one 64-bit integer.
MAX_EDITS = 4


def segment_keys(text: Column, max_edits: int) -> Column:
    """Build join keys so that, of two texts within ``max_edits``, one has an index key of the other.

    The first ``max_edits + 1`` keys are *index* keys: the text is split into that many segments, so
    at least one is unaffected by the edits. The rest are *probe* keys: substrings at the positions
    an unedited segment of an equal-length or shorter text could have shifted to (Li et al.,
    "Pass-Join", 2011). Each key includes the indexed text's length and the segment number.
    """
    num_segments = max_edits + 1

    def build_key(
        text_length: Column, length_diff: int, segment: int, shift: int
    ) -> Column:
        indexed_length = text_length - length_diff
        start, end = (
            (indexed_length / num_segments * boundary).cast("int")
            for boundary in (segment, segment + 1)
        )
        return xxhash64(
            indexed_length, lit(segment), text.substr(start + shift + 1, end - start)
        )

    index_specs = [(0, segment, 0) for segment in range(num_segments)]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment and (length_diff or shift)
    ]
    return let(
        F.length(text),
        lambda length: array(
            *(build_key(length, *spec) for spec in index_specs + probe_specs)
        ),
    )


def bigram_parities(text: Column) -> Column:
    """Compute a 64-bit signature with a bit set for each bigram hash bucket with an odd count."""

    def compute_parities(chars: Column) -> Column:
        def bigram_mask(char: Column, pos: Column) -> Column:
            bigram_hash = F.hash(char, get(chars, pos + 1))
            return call_function("shiftleft", lit(1).cast("long"), bigram_hash)

        zero = lit(0).cast("long")
        return aggregate(
            transform(chars, bigram_mask), zero, lambda acc, mask: acc.bitwiseXOR(mask)
        )

    return let(split(text, ""), compute_parities)


def may_be_within_edit_distance(
    parities: Column, other_parities: Column, max_edits: int
) -> Column:
    """Prefilter text pairs with no false negatives, since an edit flips at most four parity bits."""
    return bit_count(parities.bitwiseXOR(other_parities)) <= 4 * max_edits


def is_within_edit_distance(text: Column, other: Column, max_edits: int) -> Column:
    """Check whether two non-empty texts are within a Levenshtein distance of ``max_edits``.

    Runs the bit-parallel automaton of Wu and Manber (1992) over the band of diagonals reachable
    within ``max_edits``. The state is packed into one integer, with a lane of bits per edit count
    and a bit per diagonal in each lane, so each character advances all of them at once.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}")
    lane_width = 2 * max_edits + 1
    lane_low_bits = lit(
        sum(1 << lane_width * edits for edits in range(max_edits + 1))
    ).cast("long")
    initial_state = sum(
        1 << lane_width * edits + max_edits + edits for edits in range(max_edits + 1)
    )

    def mask_by_edit_budget(state: Column, edits: int) -> Column:
        return state.bitwiseAND((1 << lane_width * (max_edits + 1 - edits)) - 1)

    def apply_insertions(state: Column) -> Column:
        counts = range(1, max_edits + 1)
        inserted = (
            shiftleft(mask_by_edit_budget(state, n), n * (lane_width + 1))
            for n in counts
        )
        return _bitwise_or_all(state, *inserted)

    def advance(state: Column, match_mask: Column) -> Column:
        matched = state.bitwiseAND(match_mask * lane_low_bits)
        substituted = shiftleft(mask_by_edit_budget(state, 1), lane_width)
        deleted = shiftleft(mask_by_edit_budget(state, 1), lane_width - 1)
        next_state = let(
            _bitwise_or_all(matched, substituted, deleted), apply_insertions
        )
        return when(state != 0, next_state).otherwise(state)

    def run_automaton(other_chars: Column) -> Column:
        def build_match_mask(char: Column, pos: Column) -> Column:
            band_chars = (
                get(other_chars, pos + (bit - max_edits)) for bit in range(lane_width)
            )
            bits = (
                when(char == band_char, 1 << bit).otherwise(0)
                for bit, band_char in enumerate(band_chars)
            )
            return _bitwise_or_all(*bits)

        match_masks = transform(split(text, ""), build_match_mask)
        return aggregate(match_masks, lit(initial_state).cast("long"), advance)

    length_diff = F.length(other) - F.length(text)
    aligned_state = call_function(
        "shiftright", let(split(other, ""), run_automaton), length_diff + max_edits
    )
    is_accepted = aligned_state.bitwiseAND(lane_low_bits) != 0
    return when(F.abs(length_diff) <= max_edits, is_accepted).otherwise(False)


def _bitwise_or_all(*values: Column) -> Column:
    return reduce(lambda acc, value: acc.bitwiseOR(value), values)
