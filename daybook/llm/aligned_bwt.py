"""Column-wise construction of a Burrows-Wheeler order over anchored strings.

The strings of a collection are laid out so that the anchor they share stands
in one column; equal windows around it then start in the same column. From
the last column to the first, each round inserts one symbol of every string: a
stable sort by that symbol turns the order of the suffixes behind it into the
order of the suffixes before it, and the lengths of common prefixes between
neighbours follow from the old ones. Only the order and those lengths stay in
memory; the symbols wait in a file and are read column by column.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

NOTHING = 0x100  # a column where a string has no byte; it matches no other


class AnchoredStrings:
    """Strings of one task, kept in a file by column."""

    def __init__(self, columns: int):
        self.columns = columns
        self.groups: list[np.ndarray] = []
        self._file = tempfile.TemporaryFile()
        self._blocks: list[tuple[int, int]] = []

    def add(self, groups: np.ndarray, strings: list[bytes], first: np.ndarray) -> None:
        """Strings with their groups and the columns of their first bytes."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        table = np.full((len(strings), self.columns), NOTHING, np.uint16)
        row = np.repeat(np.arange(len(strings)), sizes)
        column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)
        table[row, column] = np.frombuffer(b"".join(strings), np.uint8)
        self._blocks.append((self._file.seek(0, 2), len(strings)))
        self._file.write(np.ascontiguousarray(table.T).tobytes())
        self.groups.append(groups)

    def _column(self, at: int) -> np.ndarray:
        parts = []
        for start, n in self._blocks:
            self._file.seek(start + 2 * n * at)
            parts.append(np.frombuffer(self._file.read(2 * n), np.uint16))
        return np.concatenate(parts)

    def repeats(self, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Where strings of ``length`` bytes also start in another string of the group.

        Yields (string, first column, column behind the last) for maximal runs.
        """
        groups = np.concatenate(self.groups)
        order = np.argsort(groups, kind="stable")
        # Neighbours in the order stay in their group, so its number never moves.
        group = np.cumsum(np.r_[0, groups[order][1:] != groups[order][:-1]])
        common = np.zeros(len(order), np.int32)
        run_end = np.full(len(order), -1, np.int32)
        for at in range(self.columns - 1, -1, -1):
            symbol = self._column(at)[order].astype(np.int64)
            moved = _stable_order(group << 9 | symbol)
            symbol = symbol[moved]
            common = _common_prefixes(common, moved, symbol, group)
            order = order[moved]
            long = common >= length
            hit = np.zeros(len(order), bool)
            hit[order[long | np.r_[long[1:], False]]] = True
            closed = np.flatnonzero(~hit & (run_end >= 0))
            if len(closed):
                yield closed, np.full(len(closed), at + 1, np.int32), run_end[closed]
                run_end[closed] = -1
            run_end[hit & (run_end < 0)] = at + 1
        last = np.flatnonzero(run_end >= 0)
        yield last, np.zeros(len(last), np.int32), run_end[last]
        self._file.close()


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """Stable sorting order; only groups (keys >> 9) that are out of order are sorted."""
    order = np.arange(len(keys))
    falls = np.flatnonzero(keys[1:] < keys[:-1])
    if len(falls):
        group = keys >> 9
        wrong = np.zeros(group[-1] + 1, bool)
        wrong[group[falls]] = True
        some = np.flatnonzero(wrong[group])
        order[some] = some[np.argsort(keys[some], kind="stable")]
    return order


def _common_prefixes(common: np.ndarray, moved: np.ndarray, symbol: np.ndarray,
                     group: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix with the one before it, after one more symbol."""
    same = np.r_[False, (symbol[1:] == symbol[:-1]) & (symbol[1:] != NOTHING) & (group[1:] == group[:-1])]
    out = np.where(same, common[moved] + 1, 0).astype(np.int32)
    # Suffixes that were no neighbours before share what all between them share.
    apart = np.flatnonzero(same & np.r_[False, moved[1:] != moved[:-1] + 1])
    if len(apart):
        ends = np.minimum(moved[apart] + 1, len(common))
        bounds = np.stack([moved[apart - 1] + 1, ends], axis=1).ravel()
        out[apart] = np.minimum.reduceat(np.r_[common, np.int32(0)], bounds)[::2] + 1
    return out
