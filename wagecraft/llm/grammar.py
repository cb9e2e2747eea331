"""Re-Pair compression of token ids: repeatedly replace frequent pairs with grammar rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from wagecraft.functions.arrays import find_run_starts

# Rules are added only while every symbol still fits in two bytes.
SYMBOL_BITS = 16

# A rule costs eight bytes and each use saves two, so less frequent pairs save no space.
MIN_PAIR_COUNT = 5

# Each pass replaces all pairs whose count is at least this fraction of the highest count.
_SWEEP_SHARE = 1 / 8
# Once a pass covers all eligible pairs, stop if it shrinks the sequence by less than this ratio.
_MIN_SAVING_RATIO = 0.02

_SLOT_BITS = 19
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols that expands to token ids.

    The lowest symbols map to the token ids in ``terminals``. Every other symbol is a nonterminal:
    its row in ``rules`` holds two earlier symbols, and ``rule_lengths`` holds its expanded length.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        is_present = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_present)
        sequence = (np.cumsum(is_present) - 1).astype(np.uint32).take(ids)
        rules = np.empty((0, 2), np.uint32)
        lengths = np.ones(len(terminals), np.int64)
        pairs = _pack_adjacent_pairs(sequence)
        pair_counts = _PairCounts.of(pairs)
        while (n_free_symbols := 2**SYMBOL_BITS - len(lengths)) > 0:
            frequent, covers_all_pairs = pair_counts.frequent(n_free_symbols)
            if not len(frequent):
                break
            previous_length = len(sequence)
            first_symbol = len(lengths)
            sequence, used_pairs, removed = _replace(
                sequence, pairs, frequent, first_symbol
            )
            pairs = _pack_adjacent_pairs(sequence)
            pair_counts = pair_counts.after(
                removed, _pairs_with_marked_symbols(pairs, sequence >= first_symbol)
            )
            new_rules = np.column_stack(np.divmod(used_pairs, 2**SYMBOL_BITS))
            rules = np.concatenate([rules, new_rules])
            lengths = np.append(lengths, lengths[new_rules].sum(axis=1))
            if (
                covers_all_pairs
                and len(sequence) > (1 - _MIN_SAVING_RATIO) * previous_length
            ):
                break
        return cls(terminals, rules, lengths[len(terminals) :], sequence)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``. The range must be in bounds.

        Only symbols that overlap the range are expanded. The rule lengths identify those symbols
        and give the output offset of each half of a rule.
        """
        first = self._bounds.searchsorted(start, "right") - 1
        last = self._bounds.searchsorted(stop)
        symbols = self.sequence[first:last].astype(np.intp)
        base_offset = self._bounds[first]
        offsets = self._bounds[first:last] - base_offset
        expanded = np.empty(self._bounds[last] - base_offset, np.intp)
        rule_lefts, rule_rights = self.rules.T.astype(np.intp, order="C")
        while len(symbols):
            expanded[offsets] = symbols
            nonterminals = np.flatnonzero(symbols >= len(self.terminals))
            rule_indices = symbols[nonterminals] - len(self.terminals)
            offsets = offsets[nonterminals]
            left_symbols = rule_lefts[rule_indices]
            symbols = np.append(left_symbols, rule_rights[rule_indices])
            offsets = np.append(offsets, offsets + self._lengths[left_symbols])
        return self.terminals.astype(np.uint32)[
            expanded[start - base_offset : stop - base_offset]
        ]

    def to_fields(self) -> dict[str, bytes]:
        """Serialize the four arrays as little-endian unsigned integers."""
        symbol_dtype = _symbol_dtype(len(self.terminals))
        return {
            "terminals": self.terminals.astype("<u4").tobytes(),
            "rules": self.rules.astype(symbol_dtype).tobytes(),
            "rule_lengths": self.rule_lengths.astype("<u4").tobytes(),
            "sequence": self.sequence.astype(symbol_dtype).tobytes(),
        }

    @classmethod
    def from_fields(cls, fields: Mapping[str, bytes]) -> Grammar:
        terminals = np.frombuffer(fields["terminals"], "<u4")
        symbol_dtype = _symbol_dtype(len(terminals))
        return cls(
            terminals,
            np.frombuffer(fields["rules"], symbol_dtype).reshape(-1, 2),
            np.frombuffer(fields["rule_lengths"], "<u4"),
            np.frombuffer(fields["sequence"], symbol_dtype),
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.append(np.ones(len(self.terminals), np.int64), self.rule_lengths)

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.append(0, np.cumsum(self._lengths.take(self.sequence)))


def _symbol_dtype(n_terminals: int) -> str:
    return "<u2" if n_terminals <= 2**SYMBOL_BITS else "<u4"


def _pack_adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    return sequence[:-1] << SYMBOL_BITS | sequence[1:]


def _pairs_with_marked_symbols(
    pairs: np.ndarray, symbol_mask: np.ndarray
) -> np.ndarray:
    """Return the adjacent pairs that contain a symbol selected by ``symbol_mask``."""
    return pairs[symbol_mask[:-1] | symbol_mask[1:]]


class _PairCounts(NamedTuple):
    """The sorted ``pairs`` that occur at least ``MIN_PAIR_COUNT`` times, and their ``counts``.

    A pass only creates pairs that contain a new symbol, so a pair below the minimum count can
    never become eligible again.
    """

    pairs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, occurrences: np.ndarray) -> _PairCounts:
        sorted_pairs = np.sort(occurrences)
        run_starts = find_run_starts(sorted_pairs)
        counts = np.diff(run_starts, append=len(sorted_pairs))
        eligible = np.flatnonzero(counts >= MIN_PAIR_COUNT)
        return cls(sorted_pairs[run_starts[eligible]], counts[eligible])

    def after(self, removed: np.ndarray, added: np.ndarray) -> _PairCounts:
        """Return the counts updated for the occurrences that a pass ``removed`` and ``added``."""
        removed, new = np.sort(removed), self.of(added)
        n_removed = removed.searchsorted(self.pairs, "right") - removed.searchsorted(
            self.pairs
        )
        pairs = np.append(self.pairs, new.pairs)
        counts = np.append(self.counts - n_removed, new.counts)
        order = pairs.argsort(kind="stable")
        order = order[counts[order] >= MIN_PAIR_COUNT]
        return _PairCounts(pairs[order], counts[order])

    def frequent(self, max_pairs: int) -> tuple[np.ndarray, bool]:
        """Return the next pass's pairs by descending count, and whether all eligible pairs made the cutoff."""
        min_count = max(MIN_PAIR_COUNT, int(_SWEEP_SHARE * self.counts.max(initial=0)))
        selected = np.flatnonzero(self.counts >= min_count)
        selected = selected[
            np.argsort(-self.counts[selected], kind="stable")[:max_pairs]
        ]
        return self.pairs[selected], min_count == MIN_PAIR_COUNT


def _replace(
    sequence: np.ndarray, pairs: np.ndarray, frequent: np.ndarray, first_symbol: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace occurrences of the ``frequent`` pairs with new symbols.

    Returns the new sequence, the pairs that became rules, and the removed occurrences of ``pairs``.
    """
    # On a hash collision, the less frequent pair is deferred to the next pass.
    slots, best_ranks = np.unique(_hash_slot(frequent), return_index=True)
    rank_by_slot = np.zeros(2**_SLOT_BITS, np.uint16)
    rank_by_slot[slots] = best_ranks
    ranks = rank_by_slot.take(_hash_slot(pairs))
    positions = np.flatnonzero(frequent.take(ranks) == pairs)
    ranks = ranks[positions]

    # On overlap, skip the less frequent pair; in a run of one symbol, skip every other occurrence.
    precedence = 2 * ranks.astype(np.intp) + (positions & 1)
    overlaps = np.diff(positions) == 1
    skip_later = np.diff(precedence) > 0
    is_skipped = np.append(overlaps & ~skip_later, False) | np.append(
        False, overlaps & skip_later
    )
    selected = np.flatnonzero(~is_skipped)
    positions = positions[selected]
    ranks = ranks[selected]

    is_used = np.bincount(ranks, minlength=len(frequent)) > 0
    sequence[positions] = (first_symbol + np.cumsum(is_used) - 1).take(ranks)
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    replaced_mask = ~keep_mask
    replaced_mask[positions] = True
    return (
        sequence.compress(keep_mask),
        frequent[is_used],
        _pairs_with_marked_symbols(pairs, replaced_mask),
    )


def _hash_slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * _GOLDEN_RATIO) >> (32 - _SLOT_BITS)
