import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesflow.llm.token_counts import LONG_RUN_CHARS, apply_edit_log, count_tokens
from seriesflow.llm.token_tree import TokenTree
from tests.llm.samples import (
    documents,
    sort_rows,
    generate_text,
    table,
    collect_sorted,
    with_conflicting_columns,
)

EDIT_LOG_SCHEMA = "doc_id long, edit_no int, start long, removed long, inserted string"

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "the",
    "a",
    "'",
    "s",
    "ll",
    "12",
    ".",
    "é",
    "😀",
]
texts = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
edits = st.tuples(st.integers(-2, 70), st.integers(-1, 30), texts)


@pytest.fixture(scope="module")
def count():
    """Return a reference token counter that encodes the full text with the same vocabulary in another library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=500, deadline=None)
@given(
    parts=st.lists(texts, max_size=6),
    changes=st.lists(edits, max_size=8),
    leaf_chars=st.integers(1, 6),
)
def test_incremental_count_matches_full_recount_after_edits(
    count, parts, changes, leaf_chars
):
    text = "".join(parts)
    tree = TokenTree(text, count, leaf_chars)
    assert tree.total == count(text)
    for start, removed, inserted in changes:
        tree.replace(start, removed, inserted)
        text = (
            text[: max(start, 0)] + inserted + text[max(start, 0) + max(removed, 0) :]
        )
        assert (tree.text, tree.chars[1], tree.total) == (text, len(text), count(text))


def test_stored_tree_avoids_reencoding_most_of_long_text(spark, tmp_path, count):
    text = generate_text(100_000, 1)
    count_tokens(documents(spark, [(1, text)])).write.parquet(str(tmp_path / "counted"))
    edit_log = table(
        spark, EDIT_LOG_SCHEMA, [(1, 2, 5, 3, "[gone]"), (1, 1, 400_000, 50_000, "")]
    )
    result = apply_edit_log(
        spark.read.parquet(str(tmp_path / "counted")), edit_log
    ).first()
    edited = f"{text[:5]}[gone]{text[8:400_000]}{text[450_000:]}"
    assert (result.text, result.tokens_before, result.n_tokens) == (
        edited,
        count(text),
        count(edited),
    )
    assert result.reencoded_chars < 1200


def test_applies_edit_log_without_broadcast_join(spark, no_broadcasts):
    counted = count_tokens(documents(spark, [(1, "one"), (2, "two"), (None, "no id")]))
    result = apply_edit_log(counted, table(spark, EDIT_LOG_SCHEMA, [(1, 1, 0, 0, "n")]))
    assert collect_sorted(result.select("doc_id", "text")) == [
        (1, "none"),
        (2, "two"),
        (None, "no id"),
    ]


def test_stored_tree_is_reused_only_when_text_and_vocabulary_match(spark, count):
    counted = count_tokens(documents(spark, [(1, "one two")]))
    # Store a deliberately wrong count to detect when the stored tree is reused.
    tampered = counted.withColumn(
        "token_tree", F.col("token_tree").withField("tokens", F.lit([0, 99]))
    )
    other_ranks_path = str(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    assert count_tokens(tampered, tree="token_tree").first().n_tokens == 99
    rewritten = tampered.withColumn("text", F.lit("o e t o"))
    assert count_tokens(rewritten, tree="token_tree").first().n_tokens == count(
        "o e t o"
    )
    assert (
        count_tokens(tampered, tree="token_tree", ranks_path=other_ranks_path)
        .first()
        .n_tokens
        == 2
    )


def test_counts_tokens_in_long_whitespace_runs(spark, count):
    runs = [
        whitespace * size
        for whitespace in ("\n", "\xa0", "\n\n ")
        for size in range(LONG_RUN_CHARS - 1, LONG_RUN_CHARS + 3)
    ]
    padded = [
        prefix + run + suffix
        for run in runs
        for prefix in ("", "a\x1c")
        for suffix in ("", " b", "\x1c", "'s")
    ]
    padded += [f"a{' ' * 1_100_000}b", "\n" * 1_100_000]
    result = count_tokens(documents(spark, enumerate(padded))).select(
        "doc_id", "n_tokens"
    )
    assert collect_sorted(result) == sort_rows(enumerate(map(count, padded)))


def test_handles_edge_case_rows_and_edits(spark, count):
    rows = [(1, None), (2, None), (3, ""), (4, "<|endoftext|>"), (5, "a b"), (5, "a b")]
    rows += [(None, "no id"), (6, "all of it")]
    edit_log = [
        (2, 1, 9, 9, "new"),
        (5, 1, 1, None, "!"),
        (5, 1, 1, None, "!"),
        (4, 1, None, 2, "x"),
    ]
    edit_log += [(6, None, 0, 99, None), (None, 1, 0, 1, "x"), (77, 1, 0, 1, "x")]
    counted = count_tokens(with_conflicting_columns(documents(spark, rows)))
    result = apply_edit_log(
        with_conflicting_columns(counted),
        with_conflicting_columns(table(spark, EDIT_LOG_SCHEMA, edit_log)),
    )
    edited_texts = [None, "new", "", "<|endoftext|>", "a! b", "a! b", "no id", ""]
    expected = [
        (doc_id, new, count(old), count(new))
        for (doc_id, old), new in zip(rows, edited_texts)
    ]
    assert collect_sorted(
        result.select("doc_id", "text", "tokens_before", "n_tokens")
    ) == sort_rows(expected)


def test_empty_tables(spark):
    assert (
        apply_edit_log(
            count_tokens(documents(spark, [])), table(spark, EDIT_LOG_SCHEMA, [])
        ).collect()
        == []
    )
