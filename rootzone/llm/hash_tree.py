"""Persistent binary Merkle trees: an update copies one path and shares all other nodes.

A *proof* has one step per ancestor of a node, from its parent up to the root. Each step holds the
sibling digests to the left and right of the path. One is empty, or both if there is no sibling.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

Proof = tuple[tuple[str, str], ...]


class Node(NamedTuple):
    """A tree node. Without ``children``, it is a leaf or a stub for a subtree stored elsewhere."""

    digest: str
    children: tuple = ()


def build_parent(*children: Node) -> Node:
    """Build a parent node by hashing the concatenated hex digests of its children."""
    return Node(
        sha256("".join(child.digest for child in children).encode()).hexdigest(),
        children,
    )


def build_subtree(digests: Sequence[str], height: int) -> Node:
    """Build a subtree of the given ``height`` from leaf digests and return its root."""
    level = [*map(Node, digests)]
    for _ in range(height):
        level = [
            build_parent(*level[start : start + 2]) for start in range(0, len(level), 2)
        ]
    (root,) = level
    return root


def root_from_proof(node: Node, proof: Proof) -> Node:
    """Reconstruct the root of the enclosing tree from ``node`` and its ``proof``."""
    for left, right in proof:
        node = build_parent(
            *(child for child in (Node(left), node, Node(right)) if child.digest)
        )
    return node


def iter_leaf_proofs(node: Node, node_proof: Proof) -> Iterator[Proof]:
    """Yield the proof of each leaf under ``node``, left to right, by extending ``node_proof``."""
    if not node.children:
        yield node_proof
    digests = [child.digest for child in node.children]
    for child_index, child in enumerate(node.children):
        step = "".join(digests[:child_index]), "".join(digests[child_index + 1 :])
        yield from iter_leaf_proofs(child, (step, *node_proof))


def copy_path(root: Node, proof: Proof, digest: str) -> list[Node]:
    """Return a copy of the proof's path, from leaf to root, with the leaf set to ``digest``."""
    ancestors = []
    for left, _ in reversed(proof):
        child_index = 1 if left else 0
        ancestors.append((root.children, child_index))
        root = root.children[child_index]
    new_path = [Node(digest)]
    for children, child_index in reversed(ancestors):
        new_path.append(
            build_parent(
                *children[:child_index], new_path[-1], *children[child_index + 1 :]
            )
        )
    return new_path
