import corpus_pipeline
from seriesflow.llm.queries import NUM_SHARDS, read_table
from seriesflow.runtime import materialize
from tests.llm.samples import table, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_doc_ids(docs) -> list:
    return [row.doc_id for row in docs.select("doc_id").collect()]


def test_each_stage_removes_expected_injected_rows(spark, sample_dir):
    sample_docs = read_table(spark, sample_dir, "documents")
    words = sample_docs.filter("lang = 'en'").orderBy("n_chars").tail(1)[0].text.split()
    clean_text = " ".join(words[::-1])
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    # Synthetic rows. The first passes every filter even though it is duplicated and has no source.
    injected_rows = [
        (9001, clean_text),
        (9001, clean_text),
        (9002, None),
        (9003, ""),
        (9004, "12 34"),
        (9005, "жук жужжит"),
    ]
    injected_rows += [
        (9006, clean_text.upper()),
        (9007, f"{clean_text} and more"),
        (None, " ".join(words[::2])),
        (9008, benchmark_text),
    ]
    injected_docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in injected_rows],
    )
    docs = with_conflicting_columns(sample_docs.union(injected_docs))
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir), name)
        ids_by_stage[name] = collect_doc_ids(docs)

    def get_injected_ids_after(stage_name: str) -> list:
        return sorted(
            doc_id for doc_id in ids_by_stage[stage_name] if doc_id and doc_id > 9000
        )

    assert get_injected_ids_after("language_id") == [9001, 9001, 9006, 9007, 9008]
    assert get_injected_ids_after("near_dedup") == [9001, 9008]
    assert get_injected_ids_after("decontamination") == [9001]
    assert set(collect_doc_ids(sample_docs)) <= set(ids_by_stage["language_id"])
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
    assert (
        0.35 < len(ids_by_stage["mixing"]) / len(ids_by_stage["decontamination"]) < 0.65
    )
    assert sorted(ids_by_stage["sharding"]) == sorted(ids_by_stage["mixing"])
    assert {row.shard for row in docs.select("shard").collect()} <= set(
        range(NUM_SHARDS)
    )


def test_drops_unlabelled_language_in_same_script_and_keeps_short_texts(
    spark, sample_dir
):
    sample_docs = read_table(spark, sample_dir, "documents")
    full_docs = sample_docs.selectExpr("doc_id", "text", "nullif(lang, 'es') AS lang")
    short_docs = sample_docs.filter("lang != 'es'").selectExpr(
        "doc_id + 9000 AS doc_id", "substring_index(text, ' ', 3)", "NULL"
    )
    result = corpus_pipeline.identify_language(
        spark, full_docs.union(short_docs), sample_dir
    )
    assert set(collect_doc_ids(result)) == {
        *collect_doc_ids(sample_docs.filter("lang != 'es'")),
        *collect_doc_ids(short_docs),
    }


def test_empty_corpus_produces_empty_shards(spark, sample_dir, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    shards = corpus_pipeline.run(spark, str(tmp_path))
    assert shards.columns == [
        *read_table(spark, sample_dir, "documents").columns,
        "shard",
    ]
    assert shards.isEmpty()
