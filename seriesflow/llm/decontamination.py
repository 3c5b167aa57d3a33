"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum of every ``w`` consecutive word ``k``-gram hashes is selected as a fingerprint. Two texts that share
``k + w - 1`` consecutive words share a full window of hashes, and thus a fingerprint at the same offset in it.
Matches are then extended word by word, so every sufficiently long passage is found and hash collisions are rejected.

Only DataFrame functions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.joins import broadcast_if_small
from seriesflow.runtime import materialize

# Words are split on every non-alphanumeric ASCII character.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# A hash's low bits are replaced by its position, so ties resolve to the leftmost k-gram. No string has 2**30 words.
POSITION_MASK = 2**30 - 1


def tokenize_words(text: Column | str) -> Column:
    """Split text into words, lowercasing A-Z only. Null text produces an empty array."""
    normalized = F.translate(
        text, ascii_uppercase + SEPARATORS, ascii_lowercase + " " * len(SEPARATORS)
    )
    return F.array_remove(F.split(F.coalesce(normalized, F.lit("")), " "), "")


def _kgram_size(guarantee: int) -> int:
    return (guarantee + 1) // 2


def _window_kgram_hashes(guarantee: int) -> dict[str, Column]:
    """Return the packed hash and position of each k-gram from ``start - 1`` to the end of the window at ``start``."""
    k, kgram_cols = _kgram_size(guarantee), {}
    for offset in range(guarantee - k + 2):
        hashed = F.xxhash64(*[f"word_{offset + i}" for i in range(k)])
        kgram_cols[f"gram_{guarantee}_{offset}"] = hashed.bitwiseAND(
            ~POSITION_MASK
        ).bitwiseOR(F.col("start") + (offset - 1))
    return kgram_cols


def _new_minimum_position(guarantee: int) -> Column:
    """Return the position of the minimum hash in the window at ``start``, or null if the previous window shares it."""
    cols = list(_window_kgram_hashes(guarantee))
    prev_min, curr_min = (
        F.least(*window) if len(window) > 1 else F.col(*window)
        for window in (cols[:-1], cols[1:])
    )
    is_new_min = (F.col("start") == 0) | (curr_min != prev_min)
    is_full_window = F.col("start") + guarantee <= F.size("words")
    return F.when(
        is_new_min & is_full_window, curr_min.bitwiseAND(POSITION_MASK).cast("int")
    )


def winnow(df: DataFrame, guarantees: list[int]) -> DataFrame:
    """Return one row per fingerprint of ``words`` for each guarantee threshold (shortest match always detected).

    Adds ``guarantee``, ``position`` (zero-based index of the first word), ``fingerprint`` and ``is_first``.
    ``is_first`` is true exactly once per input row, on a row with a null fingerprint if necessary.

    The window slides over exploded rows to stay in whole-stage codegen. Array lambdas would be interpreted.
    """
    starts = F.expr(f"sequence(0, greatest(size(words) - {min(guarantees)}, 0))")
    guarantee, k = (
        F.lit(lengths)[F.col("tier")]
        for lengths in (guarantees, list(map(_kgram_size, guarantees)))
    )
    fingerprint = F.xxhash64(guarantee, F.slice("hashes", F.col("position") + 1, k))
    return (
        df.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("start", F.explode(starts))
        .withColumns(
            {
                f"word_{n}": F.expr(f"nvl(get(hashes, start + {n - 1}), 0)")
                for n in range(max(guarantees) + 1)
            }
        )
        .withColumns(
            {
                name: column
                for length in guarantees
                for name, column in _window_kgram_hashes(length).items()
            }
        )
        .select(
            "*",
            F.posexplode(F.array(*map(_new_minimum_position, guarantees))).alias(
                "tier", "position"
            ),
        )
        .select(
            *df.columns,
            guarantee.alias("guarantee"),
            "position",
            F.when(F.isnotnull("position"), fingerprint).alias("fingerprint"),
            F.expr("start = 0 AND tier = 0 AS is_first"),
        )
        .filter("position IS NOT NULL OR is_first")
    )


def _context_columns(max_words: int) -> list[Column]:
    """Return up to ``max_words`` words before ``position`` (nearest first), and up to as many starting at it."""
    before = F.expr(
        f"reverse(slice(words, greatest(position - {max_words}, 0) + 1, least(position, {max_words})))"
    )
    return [
        before.alias("before"),
        F.expr(f"slice(words, position + 1, {max_words})").alias("after"),
    ]


def _common_prefix_length(left: str, right: str) -> Column:
    matches_sql = f"zip_with({left}, {right}, (a, b) -> a <=> b)"
    return F.expr(f"array_position(array_append({matches_sql}, false), false) - 1")


def _build_benchmark_seeds(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return the benchmark fingerprints with their context words, and the guarantee thresholds the items require.

    An item shorter than the window needs a lower threshold: its length rounded down to a power of two.
    """
    powers_of_two = [2**exponent for exponent in range((window - 1).bit_length())]
    guarantee = F.array_max(
        F.filter(
            F.lit([*powers_of_two, window]), lambda length: length <= F.col("needed")
        )
    )
    items = (
        benchmark.filter("item_id IS NOT NULL")
        .select("item_id", tokenize_words("text").alias("words"))
        .withColumn("needed", F.least(F.size("words"), F.lit(window)))
        .withColumn("own_guarantee", guarantee)
    )
    guarantees = sorted(items.agg(F.collect_set("own_guarantee")).first()[0]) or [
        window
    ]
    seeds = winnow(items, guarantees).filter("guarantee = own_guarantee")
    seeds = seeds.select(
        "fingerprint",
        "item_id",
        "needed",
        F.struct(*_context_columns(window)).alias("item"),
    )
    return materialize(seeds.distinct(), "seeds"), guarantees


def _row_key() -> Column:
    """Build a join key that distinguishes rows with null or duplicate IDs. Rows with equal keys have equal results."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _extend_seed_matches(
    docs: DataFrame, hits: DataFrame, seeds: DataFrame, window: int
) -> DataFrame:
    """Extend hits in both directions and return ``(key, item_id, start, end)`` for sufficiently long matches."""
    # The collected set is bounded: a document has fewer hits than words.
    hits_by_doc = hits.groupBy("key").agg(
        F.collect_set(F.struct("position", "fingerprint")).alias("hits")
    )
    hits_by_doc = materialize(hits_by_doc, "suspects")
    return (
        docs.select(_row_key(), "text")
        .join(broadcast_if_small(hits_by_doc.select("key")), "key", "left_semi")
        .distinct()
        .join(hits_by_doc, "key")
        .select("key", tokenize_words("text").alias("words"), "hits")
        .select("key", "words", F.inline("hits"))
        .select("key", "position", "fingerprint", *_context_columns(window))
        .join(broadcast_if_small(seeds), "fingerprint")
        .withColumn(
            "start", F.col("position") - _common_prefix_length("before", "item.before")
        )
        .withColumn(
            "end", F.col("position") + _common_prefix_length("after", "item.after")
        )
        .filter("end - start >= needed")
        .select("key", "item_id", "start", "end")
    )


def _merge_passages(passages: DataFrame) -> DataFrame:
    """For each key, collect the ``item_ids`` and merge overlapping or adjacent passages into ``spans``."""
    passages_by_key = passages.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.collect_set(F.struct("start", "end")).alias("found"),
    )
    covered_sql = "sort_array(array_distinct(flatten(transform(found, span -> sequence(span.start, span.end - 1)))))"
    starts_sql = "filter(covered, (word, i) -> NOT get(covered, i - 1) <=> word - 1)"
    ends_sql = "filter(covered, (word, i) -> NOT get(covered, i + 1) <=> word + 1)"
    return passages_by_key.withColumn("covered", F.expr(covered_sql)).selectExpr(
        "key",
        "item_ids",
        "bigint(size(covered)) AS n_hit",
        f"zip_with({starts_sql}, {ends_sql}, (first, last) -> named_struct('start', first, 'end', last + 1)) AS spans",
    )


def _overlap_by_key(
    docs: DataFrame, benchmark: DataFrame, window: int, min_percent: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window has at least one word")
    seeds, guarantees = _build_benchmark_seeds(benchmark, window)
    seed_fingerprints = materialize(
        seeds.select("fingerprint", F.lit(True).alias("is_hit")).distinct(),
        "fingerprints",
    )
    # Replace null fingerprints with a hash of the row key, so short texts do not cause skew on a null join key.
    doc_fingerprints = (
        winnow(
            docs.select(_row_key(), tokenize_words("text").alias("words")), guarantees
        )
        .withColumns(
            {
                "n_words": F.size("words").cast("long"),
                "fingerprint": F.nvl("fingerprint", F.xxhash64("key")),
            }
        )
        .select("key", "n_words", "is_first", "position", "fingerprint")
        .join(broadcast_if_small(seed_fingerprints), "fingerprint", "left")
        .filter("is_first OR is_hit")
    )
    doc_fingerprints = materialize(doc_fingerprints, "hits")
    passages = _extend_seed_matches(
        docs, doc_fingerprints.filter("is_hit AND position IS NOT NULL"), seeds, window
    )
    return (
        doc_fingerprints.filter("is_first")
        .join(materialize(_merge_passages(passages), "passages"), "key", "left")
        .selectExpr(
            "key",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(spans, array()) AS spans",
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
    )


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Compute each document's overlap with the benchmark items (``item_id``, ``text``).

    A word matches if it is part of ``window`` consecutive words shared with an item, or of a complete shorter item.
    Returns per row: ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids``, the matched words as zero-based,
    half-open ``spans``, and ``contaminated`` (at least one word and at least ``min_percent`` percent of words match).

    Null and empty texts have no words, and long texts are not truncated. Rows with null or duplicate IDs are each
    evaluated on their own text. Items with a null ID or no words are ignored, and duplicate items count once.
    An empty benchmark produces no matches. Other columns are ignored.
    """
    overlap = _overlap_by_key(docs, benchmark, window, min_percent)
    return overlap.select("key.doc_id", *overlap.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags as contaminated, preserving all columns."""
    overlap = _overlap_by_key(docs, benchmark, window, min_percent)
    contaminated_keys = materialize(
        overlap.filter("contaminated").select("key"), "contaminated"
    )
    keyed_docs = docs.select(_row_key(), F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "key", "left_anti"
    ).select("row.*")
