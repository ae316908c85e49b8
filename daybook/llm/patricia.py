"""A compressed radix trie over byte strings whose terminals keep the smallest owner.

The trie takes at most about ``limit`` bytes of memory, its nodes included. Beyond that its largest
subtree moves to a file of the task's own, later strings of that subtree are
appended there, and the file is worked through by a trie of its own at the
end. Files vanish with the task that opened them.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

Owner = tuple  # (identifier is missing, identifier, row), compared as a tuple
NODE = 600  # bytes that a node takes beside its text: objects, children, owner and tags


class _Node:
    __slots__ = ("label", "children", "terminal", "spilled")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.terminal: list | None = None
        self.spilled = None


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many leading bytes of ``label`` equal ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        mid = (low + high + 1) // 2
        if label[low:mid] == text[at + low:at + mid]:
            low = mid
        else:
            high = mid - 1
    return low


class PatriciaTrie:
    """Insert ``(text, owner, count, tag)``; read one group per distinct text."""

    def __init__(self, limit: int = 128 << 20):
        self.root = _Node(b"")
        self.limit = limit
        self.held = 0

    def insert(self, text: bytes, owner: Owner, count: int, tags: list) -> None:
        node, at = self.root, 0
        while True:
            if node.spilled is not None:
                pickle.dump((text, owner, count, tags), node.spilled)
                return
            if at == len(text):
                break
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.held += NODE + len(child.label)
                node, at = child, len(text)
                break
            if text.startswith(child.label, at):
                node, at = child, at + len(child.label)
                continue
            k = _shared(child.label, text, at)
            upper = _Node(child.label[:k])
            child.label = child.label[k:]
            upper.children[child.label[0]] = child
            node.children[text[at]] = upper
            self.held += NODE
            node, at = upper, at + k
        if node.terminal is None:
            node.terminal = [owner, count, list(tags)]
        else:
            node.terminal[0] = min(node.terminal[0], owner)
            node.terminal[1] += count
            node.terminal[2] += tags
        if self.held > self.limit:
            self._spill()

    def _texts(self, node: _Node, prefix: bytes) -> Iterator[tuple[bytes, list]]:
        stack = [(node, prefix)]
        while stack:
            node, prefix = stack.pop()
            if node.terminal is not None:
                yield prefix, node.terminal
            stack += [(c, prefix + c.label) for c in node.children.values()]

    @staticmethod
    def _size(node: _Node) -> int:
        total, stack = 0, [node]
        while stack:
            node = stack.pop()
            total += NODE + len(node.label)
            stack += node.children.values()
        return total

    def _spill(self) -> None:
        """Move the largest subtree under the first branching node to a file."""
        node, prefix = self.root, b""
        while len(live := [c for c in node.children.values() if c.spilled is None]) == 1:
            node = live[0]
            prefix += node.label
        if not live:  # one string alone fills the memory: nothing to split
            self.limit = self.held * 2
            return
        child = max(live, key=self._size)
        file = tempfile.TemporaryFile()
        before = self._size(child)
        for text, (owner, count, tags) in self._texts(child, prefix + child.label):
            pickle.dump((text, owner, count, tags), file)
        child.children, child.terminal, child.spilled = {}, None, file
        self.held -= before - NODE - len(child.label)

    def groups(self) -> Iterator[tuple[Owner, int, list]]:
        """``(smallest owner, rows, tags)`` of every distinct text."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            if node.terminal is not None:
                yield tuple(node.terminal)
            stack += node.children.values()
            if node.spilled is not None:
                node.spilled.seek(0)
                inner = PatriciaTrie(self.limit)
                while True:
                    try:
                        inner.insert(*pickle.load(node.spilled))
                    except EOFError:
                        break
                node.spilled.close()
                yield from inner.groups()
