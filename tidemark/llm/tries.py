"""A compressed trie of whole texts that keeps the smallest id at the end of each text."""

from __future__ import annotations


def common_length(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Texts branch where they first differ, so a beginning that many texts share is held once.

    A node is a list: the bytes that lead to it, its children by their first byte, and the smallest id
    of the texts that end there (None if none does).
    """

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.size = 0

    def insert(self, text: bytes, key: int) -> list:
        """Add a text; returns the node where it ends, whose last entry is the smallest id so far."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = [text[at:], {}, None]
                node[1][text[at]] = child
                self.size += len(child[0])
            elif not text.startswith(child[0], at):
                shared = common_length(child[0], text[at : at + len(child[0])])
                fork = [child[0][:shared], {child[0][shared]: child}, None]
                child[0] = child[0][shared:]
                node[1][text[at]] = child = fork
            node, at = child, at + len(child[0])
        if node[2] is None or key < node[2]:
            node[2] = key
        return node
