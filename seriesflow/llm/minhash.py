"""Near-duplicate detection with b-bit MinHash (Li and König, 2010).

1. Sketch each document in a single scan, producing LSH band keys and the packed low bits of its MinHash values.
2. Deduplicate identical shingle sets, keeping one representative document per set.
3. Estimate similarity from bit counts within each LSH bucket, and group pairs that may reach the threshold into
   candidate clusters.
4. Re-read only the candidates' texts and verify the links on their full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.batches import map_rows, ngram_hashes, splitmix64_mix
from seriesflow.llm.joins import broadcast_if_small
from seriesflow.llm.linking import connected_components, link_within_groups
from seriesflow.runtime import materialize

SKETCH_SCHEMA = "id long, n_shingles long, set_digest binary, signature binary, band_keys array<long>"

# Tile size per side, in signatures or in texts of up to ``SHINGLES_PER_WEIGHT`` shingles.
SIGNATURES_PER_TILE = 1024
TEXTS_PER_TILE = 512
SHINGLES_PER_WEIGHT = 1024

# Batch sizes for processing long documents (in shingles) and large tiles (in signature pairs).
SHINGLES_PER_BATCH = 512
PAIRS_PER_BATCH = 2**15


class _Document(NamedTuple):
    id: int | None
    payload: bytes | None


@dataclass(frozen=True)
class MinHash:
    """A b-bit MinHash scheme for comparing documents.

    Documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. A signature stores the lowest ``bits`` bits of each of ``permutations`` MinHash values.
    LSH banding and the estimate cutoff are each tuned to a false negative rate of at most ``miss_rate`` for
    pairs at the threshold; the rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
        if (
            self.permutations <= 0
            or self.permutations % 64
            or not 1 <= self.bits <= 8
            or self.shingle_words < 1
        ):
            raise ValueError(
                "Use a multiple of 64 permutations, 1 to 8 bits and at least one word per shingle"
            )

    def band_rows(self) -> int:
        """Return the largest number of rows per band that satisfies ``miss_rate``, to minimize false positives."""
        valid_band_sizes = [
            rows
            for rows in range(1, self.permutations + 1)
            if (1 - self.threshold**rows) ** (self.permutations // rows)
            <= self.miss_rate
        ]
        if not valid_band_sizes:
            raise ValueError(
                f"{self.permutations} permutations are too few for a threshold of {self.threshold}"
            )
        return max(valid_band_sizes)

    def least_estimate(self) -> float:
        """Return the estimate cutoff that rejects a pair at the threshold with probability at most ``miss_rate``."""
        n = self.permutations
        p_match = self.threshold + (1 - self.threshold) / 2**self.bits
        cdf = accumulate(
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(
            next(k for k, probability in enumerate(cdf) if probability > self.miss_rate)
        )

    def _corrected(self, match_counts):
        """Convert match counts to similarity estimates, correcting for random collisions in the low bits."""
        p_collision = 2.0**-self.bits
        return (match_counts / self.permutations - p_collision) / (1 - p_collision)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Splits on ASCII whitespace and lowercases only A-Z."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        shingle_hashes = np.sort(
            ngram_hashes(word_hashes, min(self.shingle_words, len(words)))
        )
        return shingle_hashes[
            np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])
        ]

    def pack(self, minhashes: np.ndarray) -> bytes:
        """Pack the low bits of the MinHash values by bit plane: bit 0 of every value, then bit 1, and so on."""
        bit_planes = (
            minhashes.astype(np.uint8) >> np.arange(self.bits, dtype=np.uint8)[:, None]
        )
        return np.packbits(bit_planes & 1).tobytes()

    def estimate(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity between two lists of packed signatures."""
        shape = (-1, self.bits, self.permutations // 64)
        packed = (
            np.frombuffer(b"".join(side), np.uint64).reshape(shape)
            for side in (left, right)
        )
        left_planes, right_planes = (
            np.ascontiguousarray(side.swapaxes(0, 1)) for side in packed
        )
        match_counts = np.full((len(left), len(right)), self.permutations, np.int32)
        batch_size = max(PAIRS_PER_BATCH // len(right), 1)
        for start in range(0, len(left), batch_size):
            mismatches = np.bitwise_or.reduce(
                left_planes[:, start : start + batch_size, None] ^ right_planes[:, None]
            )
            match_counts[start : start + batch_size] -= np.bitwise_count(
                mismatches
            ).sum(axis=2, dtype=np.int32)
        return self._corrected(match_counts)

    def confirm(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Return a mask of text pairs whose exact Jaccard similarity meets the threshold, using integer arithmetic."""
        shingle_sets = [
            self.shingles(text) for text in (left if left is right else left + right)
        ]
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        intersection = _intersection_sizes(shingle_sets, len(left), len(right))
        union = sizes[: len(left), None] + sizes[None, -len(right) :] - intersection
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (intersection > 0) & (
            intersection * threshold.denominator >= union * threshold.numerator
        )


def _intersection_sizes(
    shingle_sets: list[np.ndarray], num_left: int, num_right: int
) -> np.ndarray:
    """Return the pairwise intersection sizes between the first ``num_left`` and the last ``num_right`` sets.

    Computed as a product of incidence matrices over the shingles that occur in more than one set.
    """
    shingles = np.concatenate(shingle_sets)
    order = shingles.argsort()
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[order]
    equals_previous = np.zeros(len(order) + 1, bool)
    equals_previous[1:-1] = np.diff(shingles[order]) == 0
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    counts = np.zeros((num_left, num_right), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, SHINGLES_PER_BATCH):
        batch = slice(*columns.searchsorted([start, start + SHINGLES_PER_BATCH]))
        incidence = np.zeros((len(shingle_sets), SHINGLES_PER_BATCH), np.float32)
        incidence[set_indices[batch], columns[batch] - start] = 1
        counts += (incidence[:num_left] @ incidence[-num_right:].T).astype(np.int64)
    return counts


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum of each multiply-shift hash function over a shingle set."""
    offsets = range(0, len(shingles), SHINGLES_PER_BATCH)
    batch_minima = [
        (shingles[start : start + SHINGLES_PER_BATCH, None] * multipliers).min(axis=0)
        for start in offsets
    ]
    return np.minimum.reduce(batch_minima) >> np.uint64(32)


def _sketch_rows(
    scheme: MinHash, band_rows: int, documents: Iterator[_Document]
) -> Iterator[tuple]:
    multipliers = splitmix64_mix(
        np.arange(1, scheme.permutations + 1, dtype=np.uint64)
    ) | np.uint64(1)
    num_banded = scheme.permutations // band_rows * band_rows
    for doc_id, text in documents:
        shingles = scheme.shingles(text or b"")
        if len(shingles) == 0:
            yield doc_id, 0, None, None, None
            continue
        minhashes = _compute_minhashes(shingles, multipliers)
        band_keys = (
            (minhashes * multipliers)[:num_banded]
            .reshape(-1, band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        yield doc_id, len(shingles), xxhash.xxh3_128_digest(
            shingles.tobytes()
        ), scheme.pack(minhashes), band_keys


def _select_text_payloads(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.col("text").cast("binary").alias("payload"),
    )


def sketch(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return one ``SKETCH_SCHEMA`` row per document.

    For documents with no words, ``n_shingles`` is 0 and the other sketch columns are null.
    """
    return map_rows(
        _select_text_payloads(docs),
        _Document,
        partial(_sketch_rows, scheme, scheme.band_rows()),
        SKETCH_SCHEMA,
    )


def _find_candidate_clusters(sketches: DataFrame, scheme: MinHash) -> DataFrame:
    """Return ``(group, id, weight)``, transitively clustering pairs that share a band and may reach the threshold."""
    min_estimate = scheme.least_estimate()
    edges = link_within_groups(
        sketches.select(
            F.explode("band_keys").alias("group"), "id", F.lit(1).alias("weight")
        ),
        sketches.select("id", F.col("signature").alias("payload")),
        lambda left, right: scheme.estimate(left, right) >= min_estimate,
        SIGNATURES_PER_TILE,
    )
    clusters = connected_components(edges).selectExpr(
        "component AS group", "explode(array(id, component)) AS id"
    )
    weights = sketches.select(
        "id", F.ceil(F.col("n_shingles") / SHINGLES_PER_WEIGHT).alias("weight")
    )
    return materialize(clusters.distinct().join(weights, "id"), "candidates")


def find_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    A text shorter than the shingle size counts as one shingle. Null or blank texts have no shingles and are never
    linked. Texts are never truncated. Rows with the same id are treated as one document, linked through any of
    its texts. Rows with a null id are never linked, have a null component and are not kept. Other columns are
    ignored, and empty input produces empty output.
    """
    sketches = materialize(sketch(docs, scheme), "sketches")
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "signature", "band_keys")
    ]
    unique_sketches = materialize(
        valid_sketches.groupBy("set_digest").agg(F.min("id").alias("id"), *sketch_aggs),
        "sets",
    )
    exact_edges = valid_sketches.join(
        unique_sketches.selectExpr("set_digest", "id AS other"), "set_digest"
    ).select("id", "other")

    candidates = _find_candidate_clusters(unique_sketches, scheme)
    texts = (
        _select_text_payloads(docs)
        .dropna()
        .join(broadcast_if_small(candidates.select("id")), "id", "left_semi")
        .distinct()
    )
    confirmed_edges = link_within_groups(
        candidates, texts, scheme.confirm, TEXTS_PER_TILE
    )

    return (
        sketches.join(
            connected_components(confirmed_edges.union(exact_edges)), "id", "left"
        )
        .selectExpr(
            "id AS doc_id", "n_shingles", "coalesce(component, id) AS component_id"
        )
        .withColumn("kept", F.expr("coalesce(doc_id = component_id, false)"))
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return one row per kept document, with all columns. For duplicate ids, keep the row with the longest text."""
    components = find_near_duplicates(docs, scheme).filter("doc_id IS NOT NULL")
    status_by_id = components.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicates = materialize(
        status_by_id.filter("NOT kept OR n_rows > 1"), "duplicates"
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).filter(
        "doc_id IS NOT NULL"
    )
    unique_docs = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select("row.*")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    rank_window = Window.partitionBy("doc_id").orderBy(
        F.desc(F.octet_length("row.text")), F.to_json("row")
    )
    ranked = rows.join(repeated_ids, "doc_id", "left_semi").withColumn(
        "place", F.row_number().over(rank_window)
    )
    return unique_docs.union(ranked.filter("place = 1").select("row.*"))
