"""Vectorized longest common subsequence (LCS) over many pairs of short word sequences."""

import numpy as np

ALL_BITS = np.uint64(2**64 - 1)


def longest_common_subsequences(
    patterns: np.ndarray,
    regions: np.ndarray,
    window_sizes: np.ndarray,
    min_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find, per row, the longest LCS between the pattern and any sliding window of the region.

    Returns the LCS length and its start offset in the region; both are 0 for rows below
    ``min_lengths``. Rows hold zero-padded word hashes, and patterns are limited to 64 words.
    """
    is_match = (regions[:, :, None] == patterns[:, None, :]) & (patterns != 0)[
        :, None, :
    ]
    mask_bytes = np.zeros((*regions.shape, 8), np.uint8)
    packed = np.packbits(is_match, axis=2, bitorder="little")
    mask_bytes[:, :, : packed.shape[2]] = packed
    match_masks = mask_bytes.view("<u8")[:, :, 0]

    state = np.full(len(regions), ALL_BITS)
    for word_masks in match_masks.T:
        state = _advance_lcs_state(state, word_masks)
    # Prune rows early: the LCS over the full region is an upper bound for any window.
    candidates = np.flatnonzero(np.bitwise_count(~state) >= min_lengths)
    match_masks = match_masks[candidates]
    window_sizes = window_sizes[candidates]

    state = np.full(match_masks.shape, ALL_BITS)
    width = match_masks.shape[1]
    for step in range(min(window_sizes.max(initial=0), width)):
        shifted_masks = match_masks[:, step:] * (step < window_sizes)[:, None]
        state[:, : width - step] = _advance_lcs_state(
            state[:, : width - step], shifted_masks
        )
    lengths_by_start = np.bitwise_count(~state)

    lengths, starts = np.zeros((2, len(regions)), np.int64)
    lengths[candidates] = lengths_by_start.max(axis=1)
    starts[candidates] = width - 1 - lengths_by_start[:, ::-1].argmax(axis=1)
    meets_min_length = lengths >= min_lengths
    return lengths * meets_min_length, starts * meets_min_length


def longest_common_runs(patterns: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return the longest common substring length, in words, for each pattern and region pair."""
    run_lengths = np.zeros((len(regions), regions.shape[1] + 1), np.uint8)
    max_lengths = np.zeros(len(regions), np.uint8)
    for word in patterns.T[:, :, None]:
        run_lengths[:, 1:] = (run_lengths[:, :-1] + 1) * (
            (regions == word) & (word != 0)
        )
        max_lengths = np.maximum(max_lengths, run_lengths.max(axis=1))
    return max_lengths


def _advance_lcs_state(state: np.ndarray, match_masks: np.ndarray) -> np.ndarray:
    """Compute the next bit-parallel LCS column (Hyyrö, 2004); zero bits count the LCS length."""
    matched = state & match_masks
    return (state + matched) | (state - matched)
