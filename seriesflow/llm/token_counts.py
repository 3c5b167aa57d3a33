"""Exact token counts that are updated incrementally after edits, without re-encoding whole documents.

Each document has a segment tree of its counts in the ``token_tree`` column. If it is stored with the text, a later
redaction or correction re-encodes only a few hundred characters, regardless of document length.
"""

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import cycle
from pathlib import Path
from typing import NamedTuple

import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.batches import map_rows
from seriesflow.llm.joins import broadcast_if_small
from seriesflow.llm.token_tree import TokenTree
from seriesflow.runtime import materialize

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex used by byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex's lookahead overflows the tokenizer's stack on a million whitespace characters, so long runs are
# split out first. Python treats four more characters as whitespace than that regex does, so they are excluded.
WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
LONG_RUN_CHARS = 2**12
LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{WHITESPACE_PATTERN})({WHITESPACE_PATTERN}{{{LONG_RUN_CHARS},}})(?={WHITESPACE_PATTERN}|\Z)"
)

TOKEN_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>, stamp: binary>"
TOKEN_COUNT_SCHEMA = f"doc_id long, text string, tokens_before long, n_tokens long, reencoded_chars long, token_tree {TOKEN_TREE_SCHEMA}"


class _Document(NamedTuple):
    doc_id: int | None
    text: bytes | None
    tree: dict | None
    edits: list[dict | None] | None


def _make_token_counter(ranks: bytes) -> Callable[[str], int]:
    mergeable_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=mergeable_ranks, special_tokens={}
        ).encode_ordinary

    def count(text: str) -> int:
        if len(text) < LONG_RUN_CHARS:
            return len(get_encoder(PRE_TOKEN_PATTERN)(text))
        parts = zip(
            cycle([PRE_TOKEN_PATTERN, r"\s+"]), LONG_WHITESPACE_PATTERN.split(text)
        )
        return sum(len(get_encoder(pattern)(part)) for pattern, part in parts)

    return count


def _count_row_tokens(
    ranks: bytes, leaf_chars: int, documents: Iterator[_Document]
) -> Iterator[tuple]:
    token_counter = _make_token_counter(ranks)
    fingerprint = partial(xxhash.xxh3_64_digest, seed=zlib.crc32(ranks))
    for doc_id, raw_text, stored_tree, edits in documents:
        text = (raw_text or b"").decode(errors="replace")
        is_current = stored_tree and stored_tree["stamp"] == fingerprint(text.encode())
        tree = TokenTree(
            text, token_counter, leaf_chars, stored_tree if is_current else None
        )
        tokens_before = tree.total
        for edit in edits or ():
            if edit and edit["start"] is not None:
                tree.replace(
                    edit["start"], edit["removed"] or 0, edit["inserted"] or ""
                )
        edited_text = tree.text if tree.text or raw_text is not None else None
        yield doc_id, edited_text, tokens_before, tree.total, tree.reencoded, (
            tree.chars,
            tree.tokens,
            fingerprint(tree.text.encode()),
        )


def count_tokens(
    docs: DataFrame,
    edits: str | None = None,
    tree: str | None = None,
    ranks_path: str | None = None,
    leaf_chars: int = 256,
) -> DataFrame:
    """Return each row's edited text, token tree and counts before and after the edits, as ``TOKEN_COUNT_SCHEMA``.

    ``edits`` names a column of arrays of ``(start, removed, inserted)``. Edits are applied in order, each to the
    result of the previous one; positions are 0-based code point offsets, clamped to the text. ``tree`` names
    a column of stored trees. A row whose tree is missing, or was built for a different text or vocabulary, is
    encoded in full. ``ranks_path`` is a tiktoken rank file, by default under ``TOKENIZER_DIR``; it is only read
    on the driver.

    Null text has no tokens and stays null unless something is inserted. Special tokens are encoded as ordinary
    text. An edit without ``start`` is skipped, and other null fields remove or insert nothing. Rows are counted
    independently, regardless of id, without a shuffle. Other columns are ignored.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf holds at least one character")
    ranks = Path(
        ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    ).read_bytes()
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("binary"),
        (F.col(tree) if tree else F.lit(None)).alias("tree"),
        (F.col(edits) if edits else F.lit(None)).alias("edits"),
    )
    return map_rows(
        input_df,
        _Document,
        partial(_count_row_tokens, ranks, leaf_chars),
        TOKEN_COUNT_SCHEMA,
    )


def apply_edit_log(
    token_counts: DataFrame,
    edit_log: DataFrame,
    ranks_path: str | None = None,
    leaf_chars: int = 256,
) -> DataFrame:
    """Incrementally update a stored ``count_tokens`` result from a table of edits.

    ``edit_log`` has ``doc_id``, ``edit_no``, ``start``, ``removed`` and ``inserted``, and is applied in that sort
    order, so one document's edits must fit in a task. Duplicate rows are applied once. Edits for null or unknown
    ids are ignored. If the edited ids are few enough to broadcast, only the edited documents are shuffled.
    """
    edit_struct = F.struct("edit_no", "start", "removed", "inserted")
    edits_by_doc = (
        edit_log.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(edit_struct)).alias("edits"))
    )
    edits_by_doc = materialize(edits_by_doc, "edits")
    docs = token_counts.select("doc_id", "text", "token_tree")
    edited_ids = broadcast_if_small(edits_by_doc.select("doc_id"))
    docs_with_edits = docs.join(edited_ids, "doc_id", "left_semi").join(
        edits_by_doc, "doc_id"
    )
    all_docs = docs_with_edits.unionByName(
        docs.join(edited_ids, "doc_id", "left_anti"), allowMissingColumns=True
    )
    return count_tokens(all_docs, "edits", "token_tree", ranks_path, leaf_chars)
