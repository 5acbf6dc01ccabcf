"""Relative Lempel-Ziv parsing of words against a reference block, and the minimizer seeds that select the block."""

from collections.abc import Iterator, Sequence

import numpy as np

from faremill.llm.batches import sizes_to_offsets, concat_ranges, find_run_starts

MAX_SEGMENT_WINDOWS = 64
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

type Words = tuple[bytes, ...]


class ReferenceBlock:
    """Reference passages, indexed by their sliding windows of ``window`` words."""

    def __init__(self, window: int):
        self.window = window
        self._sources: dict[Words, tuple[Words, int]] = {}

    def add(self, passage: Words) -> None:
        """Index a passage so that factors can match against it."""
        for start in range(len(passage) - self.window + 1):
            self._sources.setdefault(
                passage[start : start + self.window], (passage, start)
            )

    def factors(self, words: Words) -> Iterator[tuple[int, int]]:
        """Parse greedily from the left, and yield the start and stop of each factor of at least ``window`` words.

        A factor is extended for as long as it matches its source passage. A window that crosses its end may still
        match another passage, so parsing resumes at the first such window rather than after the factor.
        """
        start = 0
        while start + self.window <= len(words):
            stop = start + self.window
            if source := self._sources.get(words[start:stop]):
                passage, offset = source
                for word, reference_word in zip(
                    words[stop:], passage[offset + self.window :]
                ):
                    if word != reference_word:
                        break
                    stop += 1
                yield start, stop
            start = stop - self.window + 1


def find_unmatched_spans(
    factors: Sequence[tuple[int, int]], num_words: int, window: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and stop of each span of words whose windows are not contained in any factor."""
    span_start = 0
    for start, stop in [*factors, (num_words - window + 1, num_words)]:
        if start > span_start:
            yield span_start, start + window - 1
        span_start = stop - window + 1


def split_into_segments(
    hashes: np.ndarray, word_counts: np.ndarray, window: int, seed_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts, given as word hashes and word counts, into overlapping segments that cover each window once.

    A window's seed is its minimizer, the smallest hash of ``seed_words`` consecutive words, so equal windows have equal
    seeds. A segment is a run of windows with the same seed. Returns each segment's text index, start, stop and seed.
    """
    window_counts = np.maximum(word_counts - window + 1, 0)
    text_indices = np.repeat(np.arange(len(word_counts)), window_counts)
    starts = concat_ranges(0, window_counts)
    padded = np.concatenate([hashes, np.zeros(window, np.uint64)])
    seeds = np.zeros(len(hashes), np.uint64)
    for offset in range(seed_words):
        seeds += padded[offset : offset + len(seeds)]
        seeds *= _MULTIPLIER
    covered = 1
    while step := min(covered, window - seed_words + 1 - covered):
        seeds = np.minimum(seeds[:-step], seeds[step:])
        covered = covered + step
    seeds = seeds[sizes_to_offsets(word_counts)[text_indices] + starts].view(np.int64)

    run_lengths = np.diff(find_run_starts(text_indices, seeds), append=len(seeds))
    first_windows = np.flatnonzero(
        concat_ranges(0, run_lengths) % MAX_SEGMENT_WINDOWS == 0
    )
    stops = (
        starts[first_windows] + np.diff(first_windows, append=len(seeds)) + window - 1
    )
    return (
        text_indices[first_windows],
        starts[first_windows].astype(np.int32),
        stops.astype(np.int32),
        seeds[first_windows],
    )
