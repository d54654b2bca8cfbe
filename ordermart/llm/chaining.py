"""Collinear chaining of matches between two texts, and word-level alignment of the chains."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np

# Chain score penalty per skipped word in either text; each matched word scores 1.
_GAP_COST = 0.1
# An alignment ends when the next match cannot be reached within this many edits.
MAX_GAP_EDITS = 10
# Stop extending once the score drops more than this many edits below the best score.
_X_DROP = 3


class Match(NamedTuple):
    """An exact match of ``length`` words, at ``start`` in the text and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """Word ranges in a text and its source that differ by ``edits`` insertions, deletions or substitutions."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    edits: int


class _FenwickTree:
    """Fenwick tree for prefix-maximum queries in logarithmic time."""

    _NONE = (float("-inf"), -1)

    def __init__(self, size: int):
        self._best = [self._NONE] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        node = index + 1
        while node < len(self._best):
            self._best[node] = max(self._best[node], entry)
            node += node & -node

    def best_before(self, index: int) -> tuple[float, int]:
        best = self._NONE
        while index:
            best = max(best, self._best[index])
            index &= index - 1
        return best


def score_chains(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the index of its predecessor (-1 if none).

    ``matches`` must be sorted by start. A chain advances in both texts without overlap. Gap costs are linear, so
    each match can be indexed by its source end with a value that does not depend on its successor
    (Abouelhoda and Ohlebusch, 2005).
    """
    source_ends = sorted({match.source_start + match.length for match in matches})
    pending = sorted(
        ((match.start + match.length, index) for index, match in enumerate(matches)),
        reverse=True,
    )
    tree = _FenwickTree(len(source_ends))
    scores = []
    parents = []
    for match in matches:
        while pending[-1][0] <= match.start:
            end, index = pending.pop()
            source_end = matches[index].source_start + matches[index].length
            tree.offer(
                bisect_left(source_ends, source_end),
                (scores[index] + _GAP_COST * (end + source_end), index),
            )
        value, parent = tree.best_before(bisect_right(source_ends, match.source_start))
        prefix_score = value - _GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(prefix_score, 0))
        parents.append(parent if prefix_score > 0 else -1)
    return scores, parents


def find_collinear_chains(
    matches: Sequence[Match], max_gap: int
) -> Iterator[list[int]]:
    """Partition the matches into chains of indices, highest score first. A gap over ``max_gap`` ends a chain."""
    scores, parents = score_chains(matches)
    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unassigned and (
            not chain or _gap_length(matches[index], matches[chain[-1]]) <= max_gap
        ):
            unassigned.remove(index)
            chain.append(index)
            index = parents[index]
        if chain:
            yield chain[::-1]


def extend_matches(
    chain: Sequence[Match], text: Sequence[int], source: Sequence[int]
) -> list[Match]:
    """Extend each match of a chain in both directions to a maximal exact match."""
    extended = []
    for start, source_start, _ in chain:
        last = extended[-1] if extended else None
        if (
            last
            and start - last.start == source_start - last.source_start < last.length
        ):
            extended.append(last)
            continue
        while start and source_start and text[start - 1] == source[source_start - 1]:
            start, source_start = start - 1, source_start - 1
        extended.append(
            Match(
                start,
                source_start,
                _find_first_mismatch(text, source, start, source_start) - start,
            )
        )
    return extended


def align(
    chain: Sequence[Match], text: Sequence[int], source: Sequence[int], edit_rate: float
) -> list[Alignment]:
    """Align the gaps of a chain and extend its ends, allowing at most ``edit_rate`` edits per word of the text.

    The chain is split into separate alignments wherever a gap needs too many edits.
    """
    segments = []
    for start, source_start, length in chain:
        stop = start + length
        source_stop = source_start + length
        if segments:
            last = segments[-1]
            overlap = max(last.stop - start, last.source_stop - source_start, 0)
            if overlap >= length:
                continue
            gaps = (
                text[last.stop : start + overlap],
                source[last.source_stop : source_start + overlap],
            )
            edits = last.edits + _edit_distance(*gaps)
            if edits <= edit_rate * (stop - last.start):
                segments[-1] = Alignment(
                    last.start, stop, last.source_start, source_stop, edits
                )
                continue
        segments.append(Alignment(start, stop, source_start, source_stop, 0))
    reversed_texts = text[::-1], source[::-1]
    extended = []
    for start, stop, source_start, source_stop, edits in segments:
        head, source_head, left_edits = _extend_alignment(
            *reversed_texts, len(text) - start, len(source) - source_start, edit_rate
        )
        stop, source_stop, right_edits = _extend_alignment(
            text, source, stop, source_stop, edit_rate
        )
        starts = len(text) - head, len(source) - source_head
        extended.append(
            Alignment(
                starts[0],
                stop,
                starts[1],
                source_stop,
                left_edits + edits + right_edits,
            )
        )
    return extended


def align_through(
    match: Match,
    text: Sequence[int],
    source: Sequence[int],
    edit_rate: float,
    min_words: int,
    seed_words: int,
) -> Alignment | None:
    """Return the longest alignment containing ``match``, or None if none qualifies.

    The alignment needs at least ``min_words`` words and at most ``edit_rate`` edits per word. Unlike in ``align``,
    the rate applies only to the whole alignment, so edits may cluster anywhere. Both ends are anchored by
    ``seed_words`` matching words; unanchored ends are used only if the alignment would otherwise be too short.
    """
    start, source_start, length = match
    stop = start + length
    source_stop = source_start + length
    left_ends = _find_alignment_ends(
        text[::-1],
        source[::-1],
        len(text) - start,
        len(source) - source_start,
        seed_words,
    )
    right_ends = _find_alignment_ends(text, source, stop, source_stop, seed_words)
    for left, right in zip(left_ends, right_ends):
        word_counts = length + left[:, :1] + right[:, 0]
        word_counts[left[:, 2:] + right[:, 2] > edit_rate * word_counts] = 0
        row, column = np.unravel_index(word_counts.argmax(), word_counts.shape)
        if word_counts[row, column] >= min_words:
            (head, source_head, left_edits), (tail, source_tail, right_edits) = (
                left[row].tolist(),
                right[column].tolist(),
            )
            source_span = source_start - source_head, source_stop + source_tail
            return Alignment(
                start - head, stop + tail, *source_span, left_edits + right_edits
            )
    return None


def _find_alignment_ends(
    text: Sequence[int],
    source: Sequence[int],
    start: int,
    source_start: int,
    seed_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate alignment ends as rows of (text words consumed, source words consumed, edits).

    The first array holds the ends anchored by ``seed_words`` matching words. The second adds the unanchored ends,
    which finish on a matching word and have at least as many matches as edits since the last anchor.
    """
    anchored, unanchored = [(0, 0, 0)], []
    for edits, wavefront in enumerate(
        _iter_wavefronts(text, source, start, source_start)
    ):
        anchor_offset, _, anchor_edits = anchored[-1]
        if edits - anchor_edits > MAX_GAP_EDITS:
            break
        candidates = [
            (pos, diag)
            for diag, pos in wavefront.items()
            if pos - start > anchor_offset and pos + diag > source_start
        ]
        for pos, diag in sorted(candidates, reverse=True):
            end = pos - start, pos + diag - source_start, edits
            if (
                text[pos - seed_words : pos]
                == source[pos + diag - seed_words : pos + diag]
            ):
                anchored.append(end)
                break
            if text[pos - 1] == source[
                pos + diag - 1
            ] and pos - start - anchor_offset >= 2 * (edits - anchor_edits):
                unanchored.append(end)
    return np.array(anchored), np.array(anchored + unanchored)


def _gap_length(left: Match, right: Match) -> int:
    return (
        max(right.start - left.start, right.source_start - left.source_start)
        - left.length
    )


def _find_first_mismatch(
    text: Sequence[int], source: Sequence[int], pos: int, source_pos: int
) -> int:
    """Scan from the given positions and return the text position where the words first differ or either input ends."""
    diag = source_pos - pos
    limit = min(len(text), len(source) - diag)
    while pos < limit and text[pos] == source[pos + diag]:
        pos += 1
    return pos


def _iter_wavefronts(
    text: Sequence[int], source: Sequence[int], start: int, source_start: int
) -> Iterator[dict[int, int]]:
    """Yield the furthest-reaching text position on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    wavefront = {source_start - start: start}
    while wavefront:
        wavefront = {
            diag: _find_first_mismatch(text, source, pos, pos + diag)
            for diag, pos in wavefront.items()
        }
        yield wavefront
        next_wavefront = {}
        for diag, pos in wavefront.items():
            for new_diag, new_pos in (
                (diag, pos + 1),
                (diag - 1, pos + 1),
                (diag + 1, pos),
            ):
                if next_wavefront.get(new_diag, -1) < new_pos <= len(
                    text
                ) and new_pos + new_diag <= len(source):
                    next_wavefront[new_diag] = new_pos
        wavefront = next_wavefront


def _edit_distance(text: Sequence[int], source: Sequence[int]) -> float:
    for edits, wavefront in enumerate(
        islice(_iter_wavefronts(text, source, 0, 0), MAX_GAP_EDITS + 1)
    ):
        if wavefront.get(len(source) - len(text)) == len(text):
            return edits
    return float("inf")


def _extend_alignment(
    text: Sequence[int],
    source: Sequence[int],
    start: int,
    source_start: int,
    edit_rate: float,
) -> tuple[int, int, int]:
    """Run an X-drop extension and return the best-scoring (text end, source end, edit count)."""
    best, best_score = (start, source_start, 0), 0.0
    for edits, wavefront in enumerate(
        islice(_iter_wavefronts(text, source, start, source_start), MAX_GAP_EDITS + 1)
    ):
        diag = max(wavefront, key=lambda d: 2 * wavefront[d] + d)
        score = edit_rate * (wavefront[diag] - start) - edits
        if score > best_score:
            best = (wavefront[diag], wavefront[diag] + diag, edits)
            best_score = score
        elif score < best_score - _X_DROP:
            break
    return best
