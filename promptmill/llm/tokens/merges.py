"""Vectorized BPE merges (Sennrich et al., ACL 2016) over a batch of words stored in one flat symbol array."""

import numpy as np

from promptmill.llm.batches import lengths_to_offsets
from promptmill.llm.tokens.vocabulary import NO_MERGE, Vocabulary


def merge_words(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and per-word token offsets for the non-empty words that ``offsets`` delimits in ``data``.

    Each pass merges all occurrences of the lowest-ranked pair in every word. Only pairs adjacent to a merge are
    looked up again, and finished words are removed from the array, so a long word does not slow down the others.
    """
    byte_pairs = data.astype(np.intp) << 8 | np.roll(data, -1)
    # A merge cannot span two bytes that are never adjacent in any token, so long words can be split there.
    is_last = ~vocabulary.adjacent.take(byte_pairs)
    is_last[offsets[1:] - 1] = True
    symbols = vocabulary.byte_ids[data]
    positions = np.arange(len(data), dtype=np.int32)
    ranks = np.where(is_last, NO_MERGE, vocabulary.byte_pair_ranks.take(byte_pairs))
    token_ids = symbols.copy()

    while len(symbols):
        starts = np.flatnonzero(np.roll(is_last, 1))
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
        )
        is_active = min_ranks != NO_MERGE
        merge_indices = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        token_ids[positions[merge_indices]] = symbols[merge_indices] = (
            vocabulary.merged_ids[ranks[merge_indices]]
        )
        token_ids[positions[merge_indices + 1]] = -1
        is_last[merge_indices], is_active[merge_indices + 1] = (
            is_last[merge_indices + 1],
            False,
        )
        ranks[merge_indices] = -1

        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        positions = positions[active]
        ranks = ranks[active]
        is_last = is_last[active]
        merged = np.flatnonzero(ranks == -1)
        ranks[merged] = NO_MERGE
        changed = np.concatenate([merged - 1, merged])
        changed = changed[~is_last[changed]]
        ranks[changed] = vocabulary.ranks(symbols[changed], symbols[changed + 1])

    is_token = token_ids >= 0
    return token_ids[is_token], lengths_to_offsets(is_token)[offsets]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in ``aaaa``), starting with the first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]
