"""A compressed radix trie that tracks an owner and a count for each byte-string key."""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from trainyard.storage import Location

# (key, owner, row count), where the owner is the smallest id with that key, if any.
Entry = tuple[bytes, int | None, int]

# Node memory overhead per key, excluding the key itself.
_NODE_BYTES = 400
_SPILL_SCHEMA = pa.schema(
    {"key": pa.large_binary(), "owner": pa.int64(), "count": pa.int64()}
)


class _Node:
    """A trie node representing the prefix ``key[:depth]``.

    ``key`` references the key of a terminal in this subtree, so edge labels need no extra storage.
    """

    __slots__ = ("key", "depth", "children", "owner", "count")

    def __init__(self, key: bytes, depth: int):
        self.key, self.depth = key, depth
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.count = 0


class PatriciaTrie:
    """A trie of byte strings that share a common prefix of ``depth`` bytes.

    ``weights`` holds the estimated memory usage of each subtree of the root, keyed by branch byte.
    """

    def __init__(self, depth: int = 0):
        self._root = _Node(b"", depth)
        self.weights: Counter[int] = Counter()
        self.weight = 0

    def insert(self, key: bytes, owner: int | None, count: int = 1) -> None:
        node = self._root
        while node.depth < len(key):
            branch = key[node.depth]
            child = node.children.get(branch)
            if child is None:
                child = _Node(key, len(key))
            elif (
                prefix_len := _first_mismatch(key, child.key, node.depth, child.depth)
            ) < child.depth:
                split_node = _Node(key, prefix_len)
                split_node.children[child.key[prefix_len]] = child
                child = split_node
            node.children[branch] = child
            node = child
        if not node.count:
            node.key = key
            if node is not self._root:
                self.weights[key[self._root.depth]] += len(key) + _NODE_BYTES
                self.weight += len(key) + _NODE_BYTES
        node.count += count
        if owner is not None and (node.owner is None or owner < node.owner):
            node.owner = owner

    def detach(self, branch: int) -> tuple[bytes, list[Entry]]:
        """Remove a subtree, and return its common prefix and its entries."""
        subtree = self._root.children.pop(branch)
        self.weight -= self.weights.pop(branch)
        return subtree.key[: subtree.depth], list(_iter_terminals(subtree))

    def heaviest(self) -> int:
        return max(self.weights, key=self.weights.__getitem__)

    def __iter__(self) -> Iterator[Entry]:
        return _iter_terminals(self._root)


def aggregate_entries(entries: Iterable[Entry], memory_bytes: int) -> Iterator[Entry]:
    """Partially aggregate entries within the memory limit; a key may be emitted more than once."""
    trie = PatriciaTrie()
    for entry in entries:
        trie.insert(*entry)
        if trie.weight > memory_bytes:
            yield from trie.detach(trie.heaviest())[1]
    yield from trie


def resolve(
    entries: Iterable[Entry], memory_bytes: int, spill_folder: Location
) -> Iterator[Entry]:
    """Fully aggregate entries by key, in bounded memory.

    When the trie exceeds the limit, its largest subtree is spilled to a file. Each spilled subtree
    is later rebuilt separately, rooted at its common prefix, so it can be split again if needed.
    """
    pending: list[tuple[int, Iterable[Entry]]] = [(0, entries)]
    while pending:
        depth, source = pending.pop()
        trie = PatriciaTrie(depth)
        spills = defaultdict(lambda: _SubtreeSpill(spill_folder))
        for entry in source:
            trie.insert(*entry)
            if trie.weight > memory_bytes:
                branch = trie.heaviest()
                spills[branch].write(*trie.detach(branch))
        for branch, spill in spills.items():
            if branch in trie.weights:
                spill.write(*trie.detach(branch))
            pending.append((len(spill.prefix), spill.drain()))
        yield from trie


class _SubtreeSpill:
    """Spill files for one subtree. File names are random, so task attempts never collide."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._files: list[Location] = []
        self.prefix = b""

    def write(self, prefix: bytes, entries: list[Entry]) -> None:
        prefix_len = (
            _first_mismatch(prefix, self.prefix, 0, len(self.prefix))
            if self._files
            else None
        )
        self.prefix = prefix[:prefix_len]
        self._files.append(self._folder / f"{uuid.uuid4().hex}.arrow")
        with self._files[-1].create() as stream, pa.ipc.new_stream(
            stream, _SPILL_SCHEMA
        ) as writer:
            writer.write(pa.record_batch(list(zip(*entries)), schema=_SPILL_SCHEMA))

    def drain(self) -> Iterator[Entry]:
        for file in self._files:
            table = pa.ipc.open_stream(file.read_bytes()).read_all()
            filesystem, path = file.resolve()
            filesystem.delete_file(path)
            for batch in table.to_batches(1024):
                yield from zip(*batch.to_pydict().values())


def _iter_terminals(root: _Node) -> Iterator[Entry]:
    stack = [root]
    while stack:
        node = stack.pop()
        if node.count:
            yield node.key, node.owner, node.count
        stack.extend(node.children.values())


def _first_mismatch(key: bytes, other: bytes, start: int, stop: int) -> int:
    """Return the first index from ``start`` where ``key`` ends or differs, capped at ``stop``."""
    stop = min(stop, len(key))
    left, right = key[start:stop], other[start:stop]
    if left == right:
        return stop
    return start + int(
        (np.frombuffer(left, np.uint8) != np.frombuffer(right, np.uint8)).argmax()
    )
