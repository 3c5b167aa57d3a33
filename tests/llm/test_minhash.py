import random
import re
from itertools import combinations

import numpy as np
import pytest

from seriesflow.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicates,
    sketch,
)
from tests.llm.samples import (
    documents,
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
    words,
)
from tests.llm.test_linking import label_connected_components


def shingle_set(text: str | None) -> set[tuple]:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_clusters(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    labels = label_connected_components(shingles, edges)
    return sort_rows(
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    )


def mutate_text(base_words: list[str], num_changes: int, rng: random.Random) -> str:
    changed_indices = set(rng.sample(range(len(base_words)), num_changes))
    return " ".join(
        f"x{rng.random()}" if i in changed_indices else word
        for i, word in enumerate(base_words)
    )


def build_edge_case_corpus() -> list[tuple]:
    """Build a large near-threshold cluster, a transitive chain, shared boilerplate, exact duplicates and short texts."""
    rng = random.Random(0)
    base_words = words(120, 1)
    chain_words = words(400, 2)
    texts = [
        mutate_text(base_words, rng.choice([1, 1, 2, 3, 6]), rng) for _ in range(330)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_text(60, 3)} {generate_text(rng.randrange(3, 30), 100 + seed)}"
        for seed in range(150)
    ]
    texts += [generate_text(40, 4)] * 30
    texts += [
        "One two",
        "one\tTWO\n",
        "one two three",
        "É b",
        "é b",
        "a b",
        "a b",
        "",
        " \r\n",
        None,
        None,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_matches_brute_force(spark):
    rows = build_edge_case_corpus()
    assert collect_sorted(
        find_near_duplicates(documents(spark, rows), MinHash(0.85))
    ) == brute_force_clusters(rows, 85)


def test_matches_brute_force_at_default_threshold_without_broadcasts(
    spark, no_broadcasts
):
    rows = build_edge_case_corpus()
    assert collect_sorted(
        find_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    ) == brute_force_clusters(rows, 80)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    base_words = words(104, 1)
    long_text = generate_text(60_000, 2)
    rows = [
        (1, base_words),
        (2, base_words[:89]),
        (3, words(104, 3)),
        (4, words(88, 3)),
    ]
    rows = [(doc_id, " ".join(tokens)) for doc_id, tokens in rows]
    rows += [
        (5, long_text),
        (6, f"{long_text} end"),
        (7, f"{long_text} {generate_text(20_000, 4)}"),
    ]
    result_df = find_near_duplicates(documents(spark, rows), MinHash(0.85))
    assert dict(result_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
        7: 7,
    }


NULL_AND_DUPLICATE_ID_ROWS = [
    (None, "a b"),
    (4, "a b"),
    (4, "a b"),
    (5, "a b"),
    (5, "c d"),
    (6, "c d"),
    (7, "e"),
    (7, "e f g"),
    (8, None),
]


def test_handles_null_and_duplicate_ids(spark):
    expected = [
        (None, 1, None, False),
        (4, 1, 4, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (5, 1, 4, False),
    ]
    expected += [(6, 1, 4, False), (7, 1, 7, True), (7, 1, 7, True), (8, 0, 8, True)]
    assert collect_sorted(
        find_near_duplicates(documents(spark, NULL_AND_DUPLICATE_ID_ROWS))
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, NULL_AND_DUPLICATE_ID_ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(4, "a b", "extra"), (7, "e f g", "extra"), (8, None, "extra")]
    assert collect_sorted(deduplicated_df.select("doc_id", "text", "kept")) == expected


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_packed_signatures_give_unbiased_jaccard_estimates(spark, bits):
    minhash, rows = MinHash(bits=bits), []
    for pair_index in range(60):
        tokens = words(154, pair_index)
        rows += [
            (2 * pair_index, " ".join(tokens[:104])),
            (2 * pair_index + 1, " ".join(tokens[50:])),
        ]
    signatures = [
        row.signature
        for row in sketch(documents(spark, rows), minhash).orderBy("id").collect()
    ]
    estimates = minhash.estimate(signatures[::2], signatures[1::2])
    assert {len(signature) for signature in signatures} == {256 * bits // 8}
    assert np.diag(estimates).mean() == pytest.approx(1 / 3, abs=0.025)
    assert estimates[~np.eye(60, dtype=bool)].mean() == pytest.approx(0, abs=0.005)


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"permutations": 100}, {"bits": 9}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
