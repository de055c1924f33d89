"""A compressed radix trie of byte strings (Morrison, 1968) that supports spilling subtrees."""

from collections.abc import Iterator
from dataclasses import dataclass, field

# Approximate Python memory overhead of one key's nodes, and of each entry in ``Owner.parts``.
NODE_BYTES, PART_BYTES = 800, 40


@dataclass
class Owner:
    """Aggregated state for a key: its minimum id, row count and the ``parts`` it occurred in."""

    least_id: int | None
    n_rows: int
    parts: list[int]

    def absorb(self, other: "Owner") -> None:
        """Merge ``other`` into this owner in place. Null ids sort last."""
        self.least_id = min({self.least_id, other.least_id} - {None}, default=None)
        self.n_rows += other.n_rows
        self.parts += other.parts


@dataclass
class _Node:
    """A trie node. ``children`` are keyed by their first byte, with None for a spilled child."""

    label: bytes
    children: dict[int, "_Node | None"] = field(default_factory=dict)
    weight: int = 0
    owner: Owner | None = None


class PatriciaTrie:
    """A mapping from keys to owners. Only byte-identical keys share a terminal node."""

    def __init__(self):
        self._root = _Node(b"")

    @property
    def weight(self) -> int:
        """Estimated memory usage of the trie, in bytes."""
        return self._root.weight

    def add(self, key: bytes, owner: Owner) -> bool:
        """Insert ``key`` or merge into its owner. Return False if its subtree was spilled."""
        path = [self._root]
        depth = 0
        added_bytes = PART_BYTES
        while depth < len(key):
            children, byte = path[-1].children, key[depth]
            if byte not in children:
                children[byte] = _Node(key[depth:])
                added_bytes += len(key) - depth + NODE_BYTES
            elif (child := children[byte]) is None:
                return False
            elif not key.startswith(child.label, depth):
                label = child.label
                prefix_len = _common_prefix_length(child.label, key[depth:])
                children[byte] = _Node(
                    label[:prefix_len], {label[prefix_len]: child}, child.weight
                )
                child.label = label[prefix_len:]
            path.append(children[byte])
            depth += len(path[-1].label)
        if path[-1].owner:
            path[-1].owner.absorb(owner)
        else:
            path[-1].owner = owner
        for node in path:
            node.weight += added_bytes
        return True

    def items(self) -> Iterator[tuple[bytes, Owner]]:
        """Iterate over the ``(key, owner)`` pairs that have not been spilled."""
        return _iter_items(self._root, b"")

    def spill(self) -> Iterator[tuple[bytes, Owner]]:
        """Evict subtrees and yield their items until ``weight`` is halved.

        At least one key is always retained.
        """
        target_weight = self.weight // 2
        path = [self._root]
        prefix = b""
        while self.weight > target_weight and (
            children := [*filter(None, path[-1].children.values())]
        ):
            largest, *siblings = sorted(children, key=lambda child: -child.weight)
            for child in siblings:
                if self.weight > target_weight:
                    yield from _iter_items(child, prefix)
                    path[-1].children[child.label[0]] = None
                    for node in path:
                        node.weight -= child.weight
            path.append(largest)
            prefix += largest.label


def _iter_items(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, Owner]]:
    stack = [(prefix, root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.owner:
            yield key, node.owner
        stack += [(key, child) for child in node.children.values() if child]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    return min_length - (diff_bits.bit_length() + 7) // 8
