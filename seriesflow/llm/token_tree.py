"""Segment tree of a document's token counts, updated by re-encoding only the region around each edit."""

import re
from collections.abc import Callable, Iterator

# Matches a space or newline directly after non-whitespace. No pre-token spans or looks ahead across this boundary,
# so the text on either side can be encoded independently.
PRE_TOKEN_BOUNDARY = re.compile(r"(?<=\S)[ \n]")


def _split_into_leaves(text: str, leaf_chars: int) -> Iterator[str]:
    """Split at pre-token boundaries into chunks of at least ``leaf_chars`` characters, unless the text is shorter."""
    start = 0
    while boundary := PRE_TOKEN_BOUNDARY.search(
        text, start + leaf_chars, len(text) - leaf_chars + 1
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build an array-backed sum tree: node 1 is the root, and node ``i`` sums nodes ``2i`` and ``2i + 1``."""
    width = 1 << (len(leaves) - 1).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


class TokenTree:
    """Segment tree over chunks of whole pre-tokens in ``text``, with subtree sums in ``chars`` and ``tokens``.

    Without a stored tree, the whole text is encoded once. ``reencoded`` counts the characters re-encoded by
    subsequent edits.
    """

    def __init__(
        self,
        text: str,
        count: Callable[[str], int],
        leaf_chars: int,
        stored_tree: dict | None = None,
    ):
        self.text = text
        self.count = count
        self.leaf_chars = leaf_chars
        self.reencoded = 0
        if stored_tree:
            self.chars = stored_tree["chars"]
            self.tokens = stored_tree["tokens"]
        else:
            self._plant(self._leaves(text))

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _leaves(self, text: str) -> list[tuple[int, int]]:
        return [
            (len(chunk), self.count(chunk))
            for chunk in _split_into_leaves(text, self.leaf_chars)
        ]

    def _plant(self, leaves: list[tuple[int, int]]) -> None:
        self.chars, self.tokens = (
            _build_sum_tree(list(counts)) for counts in zip(*leaves)
        )

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _set_leaf(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def replace(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters at ``start`` with ``inserted``. The range is clamped to the text."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(removed, 0), len(self.text))
        # Include one unchanged character on each side so that the region's pre-token boundaries stay valid.
        (first_leaf, region_start), (last_leaf, last_leaf_start) = self._locate(
            start - 1
        ), self._locate(end)
        region = (
            self.text[region_start:start]
            + inserted
            + self.text[end : last_leaf_start + self.chars[last_leaf]]
        )
        self.text = self.text[:start] + inserted + self.text[end:]
        self.reencoded += len(region)

        leaves = self._leaves(region)
        num_slots = last_leaf + 1 - first_leaf
        if len(leaves) <= num_slots:
            for node, leaf in enumerate(
                leaves + [(0, 0)] * (num_slots - len(leaves)), first_leaf
            ):
                self._set_leaf(node, *leaf)
        else:
            # Rebuild the tree to fit the extra leaves, reusing the counts of unchanged leaves without re-encoding.
            old_nodes = list(zip(self.chars, self.tokens))
            self._plant(
                [
                    leaf
                    for leaf in old_nodes[len(old_nodes) // 2 : first_leaf]
                    + leaves
                    + old_nodes[last_leaf + 1 :]
                    if leaf[0]
                ]
            )
