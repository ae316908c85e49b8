"""A minimal acyclic transducer: sorted terms in, their places in that order out.

Terms that end alike share states, so the automaton is much smaller than its terms. Each
transition carries the number of terms that sort before all those reached through it;
along a path these add up to the term's place, so no table of terms is needed.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Bytes of a text as bytes of its terms: A-Z become a-z, other ASCII characters end a term.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass(frozen=True)
class Transducer:
    """Transitions in order of ``keys`` (256 * state + byte); ``final`` tells where terms end."""

    keys: np.ndarray
    targets: np.ndarray
    before: np.ndarray
    final: np.ndarray
    root: int
    n_terms: int

    def places(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and place of every word of ``text`` that is a term.

        ``text`` holds bytes after :data:`TERM_BYTES` and ends with a blank. All words
        take their next transition at once; those without one drop out.
        """
        letter = text != 32
        starts = np.flatnonzero(letter & ~np.concatenate(([False], letter[:-1])))
        at, place, state = starts, np.zeros(len(starts), np.int64), np.full(len(starts), self.root)
        found = []
        while len(at) and len(self.keys):
            key = state * 256 + text[at]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            open_ = self.keys[edge] == key
            edge, starts, at = edge[open_], starts[open_], at[open_] + 1
            place, state = place[open_] + self.before[edge], self.targets[edge]
            ended = text[at] == 32
            term = ended & self.final[state]
            found.append((starts[term], place[term]))
            starts, at, place, state = (values[~ended] for values in (starts, at, place, state))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(column) for column in zip(*found))


def build_transducer(terms: Iterable[bytes]) -> Transducer:
    """The transducer of different, non-empty ``terms`` in ascending order.

    Only the states along the latest term are open. A state that no later term can reach
    is closed at once: it is replaced by an equal one if there is any.
    """
    known: dict[tuple, int] = {}
    keys, targets, before, final, sizes = [], [], [], [], []

    def closed(ends: bool, edges: list[tuple[int, int]]) -> int:
        state = known.setdefault((ends, *edges), len(known))
        if state == len(sizes):
            size = int(ends)
            for byte, target in edges:
                keys.append(state * 256 + byte)
                targets.append(target)
                before.append(size)
                size += sizes[target]
            final.append(ends)
            sizes.append(size)
        return state

    open_ = [[False, []]]
    latest = b""

    def close_below(depth: int) -> None:
        while len(open_) > depth + 1:
            state = closed(*open_.pop())
            open_[-1][1].append((latest[len(open_) - 1], state))

    for term in terms:
        close_below(len(os.path.commonprefix([latest, term])))
        open_.extend([False, []] for _ in range(len(term) + 1 - len(open_)))
        open_[-1][0] = True
        latest = term
    close_below(0)
    root = closed(*open_[0])
    return Transducer(np.array(keys, np.int64), np.array(targets, np.int64), np.array(before, np.int64),
                      np.array(final, bool), root, sizes[root])
