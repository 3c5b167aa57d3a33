"""Build a sharded training corpus from raw documents using the ``seriesflow.llm`` operators.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages process text without
truncation, pass through extra columns regardless of name, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.decontamination import drop_contaminated
from seriesflow.llm.language import filter_by_language_score, train_language_filters
from seriesflow.llm.minhash import drop_near_duplicates
from seriesflow.llm.mixing import sample_mixture, with_topic, word_count
from seriesflow.llm.queries import MIX_FRACTION, MIX_TARGETS, NUM_SHARDS, read_table
from seriesflow.llm.sharding import assign_shards
from seriesflow.runtime import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the corpus and drop documents that match none of its languages.

    Documents whose text is null, empty or has no letters are dropped. Rows with a null ``lang`` are scored but excluded
    from training, so the result is empty if no row is labelled. Duplicate rows get the same result, and a tie between
    languages does not cause a document to be dropped.
    """
    return filter_by_language_score(docs, train_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates (at least 80% similarity on five-word shingles).

    The smallest id is kept, with ties broken by longest text. Null and blank texts never match other documents and
    are kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Each row is evaluated on its own text, even if its id is null or duplicated. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions.

    A null source or language is a separate category. Null and empty texts have zero weight and are sampled normally.
    Rows with the same id, including a null id, use the same random draw.
    """
    docs_with_topic = with_topic(
        docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("document"))
    )
    mixed = sample_mixture(
        docs_with_topic.withColumn("n_tokens", word_count()), MIX_TARGETS, MIX_FRACTION
    )
    return mixed.filter("sampled").select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` column, keeping all rows. Rows with the same id, including null, share a shard."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
