"""Re-Pair compression (Larsson and Moffat, 2000) for one shard of token ids, with random-access decoding."""

from typing import NamedTuple

import numpy as np

from ordermart.llm.arrays import sizes_to_offsets, concat_ranges, find_run_starts

# A rule takes as much storage as four symbols, so replacing rarer pairs would save little or nothing.
_MIN_PAIR_COUNT = 8
# Keep iterating only while a pass shortens the sequence by more than this fraction.
_MIN_GAIN = 0.005


class Grammar(NamedTuple):
    """A Re-Pair grammar. Terminal ``s`` is the token ``alphabet[s]``; higher symbols map to the pairs in ``rules``.

    ``lengths`` holds the number of tokens that each symbol expands to, and ``sequence`` expands to the shard.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self) -> np.ndarray:
        """Decode all tokens. Each rule is expanded once and then copied."""
        lengths = self.lengths.astype(np.int64)
        offsets = sizes_to_offsets(lengths)
        expansions = self._expand(np.arange(len(lengths)), offsets[:-1], offsets[-1])
        return expansions[concat_ranges(offsets[self.sequence], lengths[self.sequence])]

    def decode_range(self, start: int, stop: int) -> np.ndarray:
        """Decode the tokens in ``[start, stop)``, expanding only the symbols that overlap the range."""
        offsets = sizes_to_offsets(self.lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        return self._expand(
            self.sequence[first:last].astype(np.int64),
            offsets[first:last] - start,
            stop - start,
        )

    def _expand(
        self, symbols: np.ndarray, positions: np.ndarray, size: int
    ) -> np.ndarray:
        tokens = np.empty(size, self.alphabet.dtype)
        while len(symbols):
            in_range = (positions < size) & (positions + self.lengths[symbols] > 0)
            is_terminal = in_range & (symbols < len(self.alphabet))
            tokens[positions[is_terminal]] = self.alphabet[symbols[is_terminal]]
            is_nonterminal = in_range & ~is_terminal
            left, right = self.rules[
                symbols[is_nonterminal] - len(self.alphabet)
            ].T.astype(np.int64)
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [
                    positions[is_nonterminal],
                    positions[is_nonterminal] + self.lengths[left],
                ]
            )
        return tokens


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar by repeatedly replacing frequent pairs with new symbols.

    Each pass replaces every pair that is more frequent than the two pairs it overlaps. Sequential Re-Pair, which
    replaces the most frequent pair first, is guaranteed to replace these occurrences too. Symbols are 16-bit
    unless the shard's alphabet takes up most of that range.
    """
    present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(present).astype(ids.dtype)
    symbol_type = np.dtype("<u2" if len(alphabet) <= 3 << 14 else "<u4")
    sequence = (np.cumsum(present) - 1).astype(symbol_type)[ids]
    rules = np.empty((0, 2), symbol_type)
    lengths = np.ones(len(alphabet), "<u4")
    # A rare pair never becomes frequent, so each pass only counts positions whose pair was frequent or has changed.
    active_mask = np.ones(len(sequence), bool)
    while symbols_left := np.iinfo(symbol_type).max + 1 - len(lengths):
        pairs, ranks = _rank_pairs(sequence, np.flatnonzero(active_mask[:-1]))
        positions, pair_indices = _select_pair_occurrences(ranks)
        counts = np.bincount(pair_indices, minlength=len(pairs))
        selected = np.argsort(-counts, kind="stable")[
            : min(symbols_left, np.count_nonzero(counts >= _MIN_PAIR_COUNT))
        ]
        if counts[selected].sum() <= _MIN_GAIN * len(sequence):
            break
        new_symbols = np.zeros(len(pairs), symbol_type)
        new_symbols[selected] = len(lengths) + np.arange(len(selected))
        rules = np.concatenate([rules, pairs[selected]])
        lengths = np.concatenate(
            [lengths, lengths[pairs[selected]].sum(axis=1, dtype=lengths.dtype)]
        )
        sequence, active_mask = _replace(
            sequence, ranks > 0, positions, new_symbols[pair_indices]
        )
    return Grammar(alphabet, rules, lengths, sequence)


def _rank_pairs(
    sequence: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs at ``positions``, rarest first, and each position's one-based pair rank (0 if none)."""
    symbol_bits = int(sequence.max(initial=0)).bit_length()
    position_bits = len(sequence).bit_length()
    keys = sequence[positions].astype(np.int64) << symbol_bits | sequence[1:][positions]
    if 2 * symbol_bits + position_bits < 64:
        # Sorting keys with their positions packed into the low bits is several times faster than an argsort.
        packed = np.sort(keys << position_bits | positions)
        keys = packed >> position_bits
        positions = packed & (1 << position_bits) - 1
    else:
        order = np.argsort(keys)
        keys, positions = keys[order], positions[order]
    run_starts = find_run_starts(keys)
    counts = np.diff(run_starts, append=len(keys))
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    frequent = frequent[np.argsort(counts[frequent], kind="stable")]
    pair_ranks = np.zeros(len(run_starts), np.int32)
    ranks = np.zeros(len(sequence), np.int32)
    pair_ranks[frequent] = np.arange(1, len(frequent) + 1)
    ranks[positions] = np.repeat(pair_ranks, counts)
    pair_positions = positions[run_starts[frequent]]
    return (
        np.stack([sequence[pair_positions], sequence[pair_positions + 1]], axis=1),
        ranks,
    )


def _select_pair_occurrences(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and indices of pairs that outrank both neighbours.

    Within a run of the same symbol, ties go to even positions.
    """
    priority = np.pad(ranks << 1, 1)
    priority[1:-1:2] += 1
    positions = np.flatnonzero(
        (priority[1:-1] > np.maximum(priority[:-2], priority[2:])) & (ranks > 0)
    )
    return positions, ranks[positions] - 1


def _replace(
    sequence: np.ndarray,
    active_mask: np.ndarray,
    positions: np.ndarray,
    symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the pairs at ``positions`` with ``symbols``, skipping zeros, and mark the newly formed pairs active."""
    replaced = np.flatnonzero(symbols)
    positions = positions[replaced]
    sequence[positions] = symbols[replaced]
    active_mask[positions - 1] = True
    retained = np.ones(len(sequence), bool)
    retained[positions + 1] = False
    retained = np.flatnonzero(retained)
    return sequence[retained], active_mask[retained]
