"""Streaming Viterbi segmentation, vectorized across streams that each advance one character per step.

Each stream keeps scores only for a sliding window the length of the longest piece, and backpointers only since its
paths last converged. The prefix shared by all surviving paths is committed and its backpointers are discarded.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np

NO_PIECE = -1
# A stream's surviving paths are stored in an int64 bitmask, which limits the piece length.
MAX_PIECE_CHARS = 62
CODE_POINT_BITS = 21
MEMO_BITS = 21
MAX_STREAMS_PER_BATCH = 1 << 15
# Longer streams are searched individually: they would soon be the only active stream in their batch, and
# single-element arrays are slower than scalars.
LONE_STREAM_CHARS = 512
# Fibonacci hashing multiplier: the odd 64-bit integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

StepScores = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PairCache:
    """Memoizes a function of two integers in a fixed-size hash table with vectorized lookups."""

    def __init__(self, compute: Callable[[int, int], int]):
        self._compute = compute
        self._keys = np.full(1 << MEMO_BITS, -1)
        self._values = np.zeros(1 << MEMO_BITS, np.int32)
        self._filled = 0

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << CODE_POINT_BITS | right
        batch_size = len(self._keys) // 4
        if len(keys) <= batch_size:
            return self._look_up(keys)
        return np.concatenate(
            [
                self._look_up(keys[start : start + batch_size])
                for start in range(0, len(keys), batch_size)
            ]
        )

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        if self._filled > len(self._keys) // 2:
            self._keys[:], self._filled = -1, 0
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - MEMO_BITS)
        ).view(np.int64)
        (pending,) = (self._keys[slots] != keys).nonzero()
        while len(pending):
            to_insert = pending[self._keys[slots[pending]] < 0]
            self._keys[slots[to_insert]] = keys[to_insert]
            new_slots = np.unique(slots[to_insert])
            pairs = (
                divmod(key, 1 << CODE_POINT_BITS)
                for key in self._keys[new_slots].tolist()
            )
            self._values[new_slots] = [self._compute(*pair) for pair in pairs]
            self._filled += len(new_slots)
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._values[slots]


class PieceMatcher:
    """Aho-Corasick-style automaton that finds the pieces ending at a stream's current position.

    A state is the longest suffix of the consumed input that is a prefix of some piece. ``pieces`` holds the piece
    strings indexed by ID, empty for IDs that never match. An out-of-vocabulary character matches ``unknown_id``.
    """

    def __init__(self, pieces: Sequence[str], unknown_id: int):
        self.unknown = unknown_id
        self.lengths = np.array([max(len(piece), 1) for piece in pieces])
        if self.lengths.max() > MAX_PIECE_CHARS:
            raise ValueError(f"Pieces may have at most {MAX_PIECE_CHARS} characters.")
        piece_to_id = {
            piece: piece_id for piece_id, piece in enumerate(pieces) if piece
        }
        self._suffixes = sorted(
            {
                piece[:length]
                for piece in piece_to_id
                for length in range(len(piece) + 1)
            }
        )
        self._states = {suffix: state for state, suffix in enumerate(self._suffixes)}

        def find_matches(suffix: str) -> list[int]:
            candidates = (suffix[start:] for start in range(len(suffix) - 1))
            return [
                *(piece_to_id[text] for text in candidates if text in piece_to_id),
                piece_to_id.get(suffix[-1:], unknown_id),
            ]

        matches_by_state = [find_matches(suffix) for suffix in self._suffixes]
        self._n_matches = np.array([len(matches) for matches in matches_by_state])
        self._first_match = self._n_matches.cumsum() - self._n_matches
        self._matches = np.array(
            [piece for matches in matches_by_state for piece in matches]
        )
        self.open_chars = np.array([len(suffix) for suffix in self._suffixes])
        self.advance = PairCache(self._next_state)

    def matches(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matching piece IDs, the stream index of each match, and each stream's offset into the matches.

        Matches are ordered longest first within each stream.
        """
        counts = self._n_matches[states]
        offsets = counts.cumsum() - counts
        streams = np.arange(len(states)).repeat(counts)
        return (
            self._matches[
                (self._first_match[states] - offsets)[streams] + np.arange(len(streams))
            ],
            streams,
            offsets,
        )

    def _next_state(self, state: int, code_point: int) -> int:
        suffix = self._suffixes[state] + chr(code_point)
        while suffix not in self._states:
            suffix = suffix[1:]
        return self._states[suffix]


def viterbi_segment(
    code_points: np.ndarray,
    bounds: np.ndarray,
    matcher: PieceMatcher,
    step_scores: StepScores,
) -> np.ndarray:
    """Segment the streams delimited by ``bounds``. Return the piece ID ending at each code point, or ``NO_PIECE``.

    Each stream's segmentation maximizes the sum of ``step_scores(previous_pieces, pieces)``, with the unknown piece
    as the initial context. Ties are broken in favor of the longer last piece.
    """
    piece_ids = np.full(len(code_points), NO_PIECE, np.int32)
    longest_first = np.argsort(-np.diff(bounds))
    n_long_streams = np.count_nonzero(np.diff(bounds) > LONE_STREAM_CHARS)
    for stream in longest_first[:n_long_streams]:
        span = slice(bounds[stream], bounds[stream + 1])
        for position, piece in _search_single_stream(
            code_points[span], matcher, step_scores
        ):
            piece_ids[span.start + position] = piece
    for batch_start in range(n_long_streams, len(longest_first), MAX_STREAMS_PER_BATCH):
        streams = longest_first[batch_start : batch_start + MAX_STREAMS_PER_BATCH]
        _BatchedViterbiSearch(
            code_points,
            bounds[streams],
            bounds[streams + 1],
            matcher,
            step_scores,
            piece_ids,
        ).run()
    return piece_ids


class _BatchedViterbiSearch:
    """Viterbi search over a batch of streams, sorted longest first so the active streams always form a prefix."""

    def __init__(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        matcher: PieceMatcher,
        step_scores: StepScores,
        piece_ids: np.ndarray,
    ):
        self._points = code_points
        self._starts = starts
        self._chosen = piece_ids
        self._matcher = matcher
        self._step_scores = step_scores
        self._running_after = len(starts) - np.bincount(ends - starts).cumsum()
        self._window = int(matcher.lengths.max())
        self._states = np.zeros(len(starts), np.int64)
        # Ring buffers of the best path's score and last piece, indexed by window position and stream.
        self._scores = np.zeros((self._window, len(starts)))
        self._last = np.full((self._window, len(starts)), matcher.unknown, np.int32)
        self._backpointers: list[np.ndarray] = []

    def run(self) -> None:
        commit_threshold = self._window
        for position, n_active in enumerate(self._running_after[1:]):
            self._step(position)
            if len(self._backpointers) >= commit_threshold or not n_active:
                self._commit(position)
                # Back off exponentially to keep the total work linear when paths are slow to converge.
                commit_threshold = 2 * len(self._backpointers) + self._window

    def _step(self, position: int) -> None:
        n_active = self._running_after[position]
        matcher = self._matcher
        self._states = matcher.advance(
            self._states[:n_active], self._points[self._starts[:n_active] + position]
        )
        pieces, streams, offsets = matcher.matches(self._states)
        prev_indices = (position + 1 - matcher.lengths[pieces]) % self._window * len(
            self._starts
        ) + streams
        scores = self._scores.take(prev_indices) + self._step_scores(
            self._last.take(prev_indices), pieces
        )
        best_scores = np.maximum.reduceat(scores, offsets)
        (best_indices,) = (scores == best_scores[streams]).nonzero()
        best_pieces = pieces[
            (
                best_indices
                if len(best_indices) == n_active
                else best_indices[np.searchsorted(best_indices, offsets)]
            )
        ]
        row = (position + 1) % self._window
        self._scores[row, :n_active], self._last[row, :n_active] = (
            best_scores,
            best_pieces,
        )
        self._backpointers.append(best_pieces)

    def _commit(self, position: int) -> None:
        """Backtrack all surviving paths at once and commit the pieces they share.

        Bit ``n`` of a stream's mask is set if some path has a piece boundary ``n`` characters earlier. A path
        survives if a piece starting at its end can still be completed; a finished stream has exactly one path.
        """
        n_active = self._running_after[position + 1]
        path_masks = np.ones(len(self._backpointers[0]), np.int64)
        path_masks[:n_active] = (
            2 << self._matcher.open_chars[self._states[:n_active]]
        ) - 1
        n_unresolved = 0
        for steps_back, pieces in enumerate(reversed(self._backpointers)):
            step_masks = path_masks[: len(pieces)]
            (converged,) = (step_masks == 1).nonzero()
            self._chosen[self._starts[converged] + (position - steps_back)] = pieces[
                converged
            ]
            if n_unresolved == steps_back and (step_masks & (step_masks - 1)).any():
                n_unresolved += 1
            step_masks[:] = (
                step_masks | (step_masks & 1) << self._matcher.lengths[pieces]
            ) >> 1
        del self._backpointers[: len(self._backpointers) - n_unresolved]


def _search_single_stream(
    code_points: np.ndarray, matcher: PieceMatcher, step_scores: StepScores
) -> Iterator[tuple[int, int]]:
    """Run a scalar Viterbi search on one stream, yielding (last character position, piece ID) as pieces are committed."""

    @lru_cache(maxsize=1 << 16)
    def advance(state: int, code_point: int) -> tuple[int, list[tuple[int, int]]]:
        states = matcher.advance(np.array([state]), np.array([code_point]))
        pieces = matcher.matches(states)[0]
        return states.item(), list(
            zip(matcher.lengths[pieces].tolist(), pieces.tolist(), strict=True)
        )

    @lru_cache(maxsize=1 << 16)
    def score_step(prev_piece: int, piece: int) -> float:
        return step_scores(np.array([prev_piece]), np.array([piece])).item()

    window = deque([(0.0, 1, matcher.unknown)], maxlen=int(matcher.lengths.max()))
    state, backpointers, commit_threshold = 0, [], window.maxlen
    for position, code_point in enumerate(map(int, code_points)):
        state, matches = advance(state, code_point)
        window.append(
            max(
                (window[-n][0] + score_step(window[-n][2], piece), n, piece)
                for n, piece in matches
            )
        )
        backpointers.append(window[-1])
        finished = position == len(code_points) - 1
        if finished or len(backpointers) >= commit_threshold:
            path_mask = 1 if finished else (2 << int(matcher.open_chars[state])) - 1
            n_unresolved = 0
            for steps_back, (_, length, piece) in enumerate(reversed(backpointers)):
                if path_mask == 1:
                    yield position - steps_back, piece
                n_unresolved += path_mask.bit_count() > 1
                path_mask = (path_mask | (path_mask & 1) << length) >> 1
            del backpointers[: len(backpointers) - n_unresolved]
            commit_threshold = 2 * n_unresolved + window.maxlen
