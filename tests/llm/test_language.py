import random

import pytest

from seriesflow.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_filters,
)
from tests.llm.samples import documents, table, collect_sorted, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string"

# Ten synthetic languages, so the language bitmask spans two bytes. Each has its own syllables.
ALPHABETS = {f"l{number}": "abcdefghijklmnopqrstuvwxyzé" for number in range(8)}
ALPHABETS |= {"greek": "αβγδεζηθ", "han": "山水火木金土"}
SYLLABLES = {
    language: [
        "".join(random.Random(f"{language}{n}").choices(letters, k=2))
        for n in range(12)
    ]
    for language, letters in ALPHABETS.items()
}


def generate_language_text(language: str, word_count: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(word_count)
    )


def build_corpus(spark, first_seed: int, word_count: int):
    seeds = range(first_seed, first_seed + 20)
    rows = [
        (seed, generate_language_text(language, word_count, seed), language)
        for language in ALPHABETS
        for seed in seeds
    ]
    return table(spark, SCHEMA, rows)


@pytest.fixture(scope="module")
def filters(spark):
    edge_cases = [
        (1, None, "l0"),
        (2, "text", None),
        (None, "", "l1"),
        (3, "123", "digits"),
        (4, "x", "und"),
    ]
    return train_language_filters(
        with_conflicting_columns(
            build_corpus(spark, 0, 200).union(table(spark, SCHEMA, edge_cases))
        )
    )


def test_identifies_language_of_held_out_texts(spark, filters):
    assert filters.languages == tuple(sorted(ALPHABETS))
    assert (
        identify_languages(build_corpus(spark, 100, 8), filters)
        .filter("lang_pred != lang OR score < 0.8")
        .collect()
        == []
    )


def test_corrects_for_false_positives_in_saturated_filters(spark):
    saturated_filters = train_language_filters(
        build_corpus(spark, 0, 200), cell_bits=12
    )
    unseen_script_text = "".join(
        random.Random(0).choices(
            [chr(code_point) for code_point in range(0x5000, 0x5400)], k=20_000
        )
    )
    match_rates, _ = saturated_filters.shares([unseen_script_text.encode()])
    assert saturated_filters.false_rates.max() > 0.25
    assert match_rates.max() < 0.03
    assert (
        identify_languages(build_corpus(spark, 100, 30), saturated_filters)
        .filter("lang_pred != lang")
        .collect()
        == []
    )


def test_noisy_labels_on_short_texts_do_not_change_predictions(spark):
    mislabeled_df = table(
        spark,
        SCHEMA,
        [
            (seed, generate_language_text("l0", 2, seed), f"stray{seed}")
            for seed in range(500, 700)
        ],
    )
    filters = train_language_filters(
        build_corpus(spark, 0, 200).union(mislabeled_df), cell_bits=16
    )
    assert (
        identify_languages(build_corpus(spark, 100, 8), filters)
        .filter("lang_pred != lang OR score < 0.8")
        .collect()
        == []
    )


def test_handles_edge_case_rows(spark, filters):
    long_text = f"{generate_language_text('l1', 2000, 1)} {generate_language_text('l2', 300_000, 2)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ² — ́"),
        (None, generate_language_text("greek", 9, 1).upper()),
    ]
    rows += [(5, long_text), (5, long_text), (6, "жж")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = identify_languages(docs_df, filters)
    assert result_df.columns == docs_df.columns
    expected = [(1, "und", 0), (2, "und", 0), (3, "und", 0), (5, "l2", 1), (5, "l2", 1)]
    expected += [(6, "greek", 0), (None, "greek", 1)]
    assert (
        collect_sorted(result_df.selectExpr("doc_id", "lang_pred", "int(round(score))"))
        == expected
    )
    filtered_df = filter_by_language_score(docs_df, filters)
    assert collect_sorted(filtered_df.select("doc_id", "score")) == [
        (5, "extra"),
        (5, "extra"),
        (None, "extra"),
    ]


def test_batch_predictions_match_individual_predictions(filters):
    texts = [
        generate_language_text(language, 3, 7).encode() for language in ALPHABETS
    ] + [b"", b"\xff a"]
    assert filters.predict(texts) == [filters.predict([text])[0] for text in texts]


def test_handles_empty_tables(spark, filters):
    assert identify_languages(documents(spark, []), filters).collect() == []
    empty_filters = train_language_filters(table(spark, SCHEMA, []))
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "text")]), empty_filters)
    ) == [(1, "text", "und", 0.0)]
