"""Brute-force reference implementation of the conversation prefix trie."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from tests.llm.corpora import sort_rows


@dataclass
class _Node:
    parent: _Node | None
    depth: int
    n_chars: int
    members: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    children: dict[tuple[str, str], _Node] = field(default_factory=dict)
    n_leaves: int = 0
    saved: int = 0


def reference_prefix_trie(
    conversations: list[tuple[int, list[tuple[str, str]]]],
) -> list[tuple]:
    """Return the expected ``build_prefix_trie`` rows for ``(conv_id, [(role, text), ...])`` conversations."""
    nodes = [_Node(None, 0, 0)] if conversations else []
    rows = []
    for conv_id, messages in conversations:
        node = nodes[0]
        node.members.append(conv_id)
        for message in messages:
            if message not in node.children:
                nodes.append(
                    node.children.setdefault(
                        message, _Node(node, node.depth + 1, len(message[1]))
                    )
                )
            node = node.children[message]
            node.members.append(conv_id)
        node.ends.append(conv_id)
    for node in nodes:
        node.members.sort()
    for node in reversed(nodes):
        children = node.children.values()
        node.n_leaves = sum(child.n_leaves for child in children) or 1
        node.saved = (len(node.members) - 1) * node.n_chars + sum(
            child.saved for child in children
        )
        digest = hashlib.sha256(
            ",".join(map(str, sorted(node.ends))).encode()
        ).hexdigest()
        position = (node.members[0], node.depth, node.parent and node.parent.members[0])
        counts = (len(node.members), len(children), node.n_leaves, node.saved)
        rows.append((*position, *counts, digest, len(node.ends), node.n_chars))
    return sort_rows(rows)
