"""Named queries that run each corpus operator on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.decontamination import compute_benchmark_overlap
from seriesflow.llm.language import identify_languages, train_language_filters
from seriesflow.llm.minhash import MinHash, find_near_duplicates
from seriesflow.llm.mixing import (
    TemperatureTarget,
    sample_mixture,
    with_topic,
    word_count,
)
from seriesflow.llm.neighbours import build_index, search
from seriesflow.llm.quality import score_quality, train_quality_model
from seriesflow.llm.sharding import shard_manifest, shard_for_key
from seriesflow.llm.toxicity import score_toxicity, train_toxicity_model
from seriesflow.llm.training import clean_binary_labels, in_fold
from seriesflow.llm.warc import read_archives, resolve_revisits, write_archives
from seriesflow.runtime import materialize, new_scratch_path

NUM_SHARDS = 16

# The training mix samples half of the tokens. It rebalances sources most strongly, then languages, then topics.
MIX_TARGETS = {
    "source": TemperatureTarget(0.5),
    "lang": TemperatureTarget(0.7),
    "topic": TemperatureTarget(0.9),
}
MIX_FRACTION = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir).drop("payload", "url", "file")
    payload_cols = ["payload_bytes", "payload_digest"]
    resolved = resolve_revisits(records, payload_cols)
    return resolved.select(
        "page_id", *payload_cols, "record_type", "refers_to", "segments", "status"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after resharding to 17."""
    manifest = shard_manifest(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    new_shard = shard_for_key("doc_id", NUM_SHARDS + 1).alias("grown_shard")
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        new_shard,
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with 20% held out from training.

    The model is trained on positive labels; the full set of cleaned labels is used only to estimate the class prior.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = clean_binary_labels(
        read_table(spark, data_dir, "labels").filter(~held_out), "toxic"
    )
    prior = labels.agg(F.avg("label")).first()[0] or 0.0
    model = train_toxicity_model(
        docs.filter(~held_out), labels.filter("label = 1"), prior
    )
    return _select_predictions(score_toxicity(docs, model), held_out, 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with 25% held out from training. Scores of 0.7 or more count as high quality."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, 0.7)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability for the training mix and whether it was sampled."""
    docs = with_topic(read_table(spark, data_dir, "documents"))
    doc_metadata = materialize(
        docs.select("doc_id", *MIX_TARGETS, word_count().alias("n_tokens")), "profiles"
    )
    return sample_mixture(doc_metadata, MIX_TARGETS, MIX_FRACTION)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, with a digest of matched item ids."""
    overlap = compute_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_cols = [
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
    ]
    return overlap.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with 25% held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
