"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters share the same size and hash functions and
are interleaved, so each cell is a bitmask of languages, and the AND of an n-gram's cells gives every language
that contains it. The predicted language is the one that matches the most n-grams in the text.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.batches import batch_by_size, ngram_hashes, iter_texts
from seriesflow.runtime import materialize

UNDETERMINED = "und"

# Bigrams handle large alphabets and very short texts; 4-grams distinguish related languages.
NGRAM_LENGTHS = (2, 4)

# Each probe uses a separate 21-bit slice of an n-gram's 64-bit hash.
PROBES, PROBE_BITS = 3, 21

# Caps the model, which is sent to every task, at 64 bytes per cell.
MAX_LANGUAGES = 512

# Smoothing added to each language's n-gram total when comparing languages, since tiny samples inflate frequencies.
PRIOR_NGRAMS = 10_000

# Fraction of a language's expected 4-gram match rate that a text must reach. Languages with the same script share
# most bigrams but few 4-grams. The value is below 0.5 so that a text mixing two trained languages passes.
MIN_NGRAM_MATCH_RATIO = 0.4

SPACE = ord(" ")


def _normalize_code_points(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert the texts to lowercase code points, with one space around each run of letters and marks.

    Also returns the text index of each code point, and whether each text contains a letter.
    """
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    lengths = np.array([len(text) for text in padded])
    starts = np.cumsum(lengths) - lengths
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    unique_points = np.flatnonzero(np.bincount(code_points))
    categories = np.zeros(unique_points[-1] + 1, np.uint8)
    categories[unique_points] = [
        ord(unicodedata.category(chr(code_point))[0]) for code_point in unique_points
    ]
    categories = categories.take(code_points)
    is_letter = categories == ord("L")
    in_word = is_letter | (categories == ord("M"))
    keep = in_word | np.roll(in_word, 1)
    keep[starts] = True
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    return (
        np.where(in_word, code_points, SPACE)[keep],
        text_ids[keep],
        np.logical_or.reduceat(is_letter, starts),
    )


def _hash_ngrams(
    code_points: np.ndarray, text_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and their text indices for each n-gram length, skipping n-grams that cross text boundaries."""
    for length in NGRAM_LENGTHS:
        hashes = ngram_hashes(code_points, length)
        in_same_text = text_ids[: len(hashes)] == text_ids[length - 1 :]
        yield hashes[in_same_text], text_ids[: len(hashes)][in_same_text]


def _bloom_probe_indices(hashes: np.ndarray, cells: int) -> list[np.ndarray]:
    return [
        (hashes.view(np.int64) >> (probe * PROBE_BITS)) & (cells - 1)
        for probe in range(PROBES)
    ]


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i % 8`` of ``masks[i // 8]`` is the filter for ``languages[i]``. ``false_rates[i]`` is its false positive
    rate, and ``usual_shares[i]`` is its expected 4-gram match rate on unseen text in that language.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_rates: np.ndarray
    usual_shares: np.ndarray

    def _hits(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-language hits and n-gram totals by length and text, plus a mask of texts with letters."""
        code_points, point_text_ids, has_letter = _normalize_code_points(texts)
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        totals = np.zeros((len(NGRAM_LENGTHS), len(texts)))
        hits = np.zeros((*totals.shape, len(self.masks), 8))
        for length_idx, (hashes, text_ids) in enumerate(
            _hash_ngrams(code_points, point_text_ids)
        ):
            totals[length_idx] = np.bincount(text_ids, minlength=len(texts))
            probes = _bloom_probe_indices(hashes, self.masks.shape[1])
            for byte_idx, cells in enumerate(self.masks):
                match_masks = np.bitwise_and.reduce(
                    [cells.take(probe) for probe in probes]
                )
                mask_counts = np.bincount(
                    text_ids * 256 + match_masks, minlength=len(texts) * 256
                ).reshape(-1, 256)
                hits[length_idx, :, byte_idx] = mask_counts @ byte_to_bits
        return (
            hits.reshape(*totals.shape, -1)[..., : len(self.languages)],
            totals,
            has_letter,
        )

    def _corrected(self, hits: np.ndarray, totals: np.ndarray) -> np.ndarray:
        hit_rates = hits / np.maximum(totals, 1)[:, None]
        # Correct for false positives, whose rate grows with the filter's fill ratio.
        return np.clip(
            (hit_rates - self.false_rates) / np.maximum(1 - self.false_rates, 1e-9),
            0,
            1,
        )

    def shares(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated n-gram match rate per text and language, plus a mask of texts with letters."""
        hits, totals, has_letter = self._hits(texts)
        return self._corrected(hits.sum(axis=0), totals.sum(axis=0)), has_letter

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return the best-matching language and its score for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores, has_letter = self.shares(texts)
        best = zip(scores.argmax(axis=1), scores.max(axis=1).tolist(), has_letter)
        return [
            (self.languages[idx], score) if is_valid else (UNDETERMINED, 0.0)
            for idx, score, is_valid in best
        ]

    def recognise(self, texts: list[bytes], min_score: float) -> list[bool]:
        """Return whether each text's best language reaches ``min_score`` and matches enough of the text's 4-grams."""
        if not self.languages:
            return [False] * len(texts)
        hits, totals, has_letter = self._hits(texts)
        scores = self._corrected(hits.sum(axis=0), totals.sum(axis=0))
        best_idx = scores.argmax(axis=1)
        num_fourgrams = totals[-1]
        num_hits = (
            self._corrected(hits[-1], num_fourgrams)[np.arange(len(texts)), best_idx]
            * num_fourgrams
        )
        min_hits = MIN_NGRAM_MATCH_RATIO * self.usual_shares[best_idx] * num_fourgrams
        # Allow a tolerance of one standard error, which matters for short texts.
        return (
            has_letter
            & (scores.max(axis=1) >= min_score)
            & (num_hits >= min_hits - np.sqrt(min_hits))
        ).tolist()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, pre-aggregating each batch before returning it to the JVM."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = iter_texts(batch["text"].filter(pc.equal(batch["lang"], language)))
            counts_by_chunk = [
                [
                    np.unique(hashes, return_counts=True)
                    for hashes, _ in _hash_ngrams(*_normalize_code_points(chunk)[:2])
                ]
                for chunk in batch_by_size(texts)
            ]
            for length, partial_counts in zip(NGRAM_LENGTHS, zip(*counts_by_chunk)):
                hashes, counts = map(np.concatenate, zip(*partial_counts))
                ngrams, inverse = np.unique(hashes, return_inverse=True)
                key_cols = {
                    "lang": pa.repeat(language, len(ngrams)),
                    "length": np.full(len(ngrams), length, np.int8),
                }
                count_cols = {
                    "ngram": ngrams.view(np.int64),
                    "n": np.bincount(inverse, counts).astype(np.int64),
                }
                yield pa.record_batch(key_cols | count_cols)


def train_language_filters(
    docs: DataFrame,
    cell_bits: int = 20,
    min_frequency: float = 1e-5,
    min_ratio: float = 0.2,
) -> LanguageBloomFilters:
    """Build filters of ``2 ** cell_bits`` cells from the n-gram counts of rows with non-null ``text`` and ``lang``.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_frequency``, so a filter
    holds at most ``1 / min_frequency`` n-grams. The frequency must also be at least ``min_ratio`` times the highest
    in any language, which excludes quoted foreign passages; smoothing limits the influence of labels with little
    text on that comparison. Duplicate rows are counted each time, and rows labelled ``und`` are ignored.
    """
    if not 6 <= cell_bits <= PROBE_BITS or min_frequency <= 0:
        raise ValueError(
            f"cell_bits must be from 6 to {PROBE_BITS}, and min_share positive"
        )
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("binary")
    ).dropna()
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    counts = labelled.mapInArrow(
        _count_ngrams, "lang string, length byte, ngram long, n long"
    )
    counts = materialize(
        counts.groupBy("lang", "length", "ngram").agg(F.sum("n").alias("n")), "ngrams"
    )
    totals = dict(counts.groupBy("lang").sum("n").limit(MAX_LANGUAGES + 1).collect())
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    total = F.map_from_arrays(
        F.lit(list(totals)).cast("array<string>"), F.lit(list(totals.values()))
    )[F.col("lang")]
    cells = 2**cell_bits
    typical_ngrams = (
        counts.withColumn("share", F.col("n") / total)
        .filter(F.col("share") >= min_frequency)
        .withColumn(
            "highest",
            F.max(F.col("n") / (total + PRIOR_NGRAMS)).over(
                Window.partitionBy("ngram")
            ),
        )
        .filter(F.col("share") >= min_ratio * F.col("highest"))
    )
    filter_words = (
        typical_ngrams.select("lang", "ngram")
        .mapInArrow(
            partial(_compute_bloom_bits, cells), "lang string, word long, bits long"
        )
        .groupBy("lang", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return _pack_bloom_filters(
        filter_words.toArrow(), cells, _estimate_ngram_coverage(counts, typical_ngrams)
    )


def _estimate_ngram_coverage(
    counts: DataFrame, typical_ngrams: DataFrame
) -> dict[str, float]:
    """Estimate each language's 4-gram match rate, treating n-grams seen only once as a proxy for unseen ones."""
    is_fourgram = F.col("length") == NGRAM_LENGTHS[-1]
    known_counts = typical_ngrams.filter(is_fourgram & (F.col("n") > 1)).select(
        "lang", F.col("n").alias("known")
    )
    fourgram_counts = (
        counts.filter(is_fourgram)
        .unionByName(known_counts, allowMissingColumns=True)
        .fillna(0)
    )
    return dict(
        fourgram_counts.groupBy("lang").agg(F.sum("known") / F.sum("n")).collect()
    )


def _compute_bloom_bits(
    cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the 64-bit word index and bitmask for each bit that an n-gram sets in its language's filter."""
    for batch in batches:
        for probe in _bloom_probe_indices(batch["ngram"].to_numpy(), cells):
            yield pa.record_batch(
                [batch["lang"], probe >> 6, 1 << (probe & 63)], ["lang", "word", "bits"]
            )


def _pack_bloom_filters(
    filter_words: pa.Table, cells: int, coverage: dict[str, float]
) -> LanguageBloomFilters:
    languages = sorted(filter_words["lang"].unique().to_pylist())
    masks = np.zeros((-(-len(languages) // 8), cells), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for lang_idx, language in enumerate(languages):
        lang_words = filter_words.filter(pc.field("lang") == language)
        packed = np.zeros(cells // 64, "<i8")
        packed[lang_words["word"].to_numpy()] = lang_words["bits"].to_numpy()
        bits = np.unpackbits(packed.view(np.uint8), bitorder="little")
        masks[lang_idx // 8] |= bits << (lang_idx % 8)
        false_positive_rates[lang_idx] = bits.mean() ** PROBES
    expected_match_rates = np.array(
        [coverage.get(language, 0.0) for language in languages]
    )
    return LanguageBloomFilters(
        tuple(languages), masks, false_positive_rates, expected_match_rates
    )


def _predict_language(filters: LanguageBloomFilters) -> Column:
    dtype = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                pred
                for batch in batch_by_size(iter_texts(texts))
                for pred in filters.predict(batch)
            ],
            dtype,
        )

    return predict(F.col("text").cast("binary"))


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams that match the predicted language.

    Each row is classified by its ``text`` alone, without a shuffle. Text that is null or has no letters gets ``und``
    with score 0, as does every text if the model has no languages. Ties go to the first language in alphabetical
    order. Existing ``lang_pred`` and ``score`` columns are overwritten, and all other columns are preserved.
    """
    prediction = _predict_language(filters)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, filters: LanguageBloomFilters, min_score: float = 0.2
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score`` in a trained language, leaving them unchanged.

    Another language with the same script can reach that score on bigrams alone, so the 4-gram match rate must also
    reach ``MIN_NGRAM_MATCH_RATIO`` times the rate in the language's own documents, with a tolerance for short texts.
    """

    @F.arrow_udf("boolean")
    def is_recognised(texts: pa.Array) -> pa.Array:
        flags = [
            flag
            for batch in batch_by_size(iter_texts(texts))
            for flag in filters.recognise(batch, min_score)
        ]
        return pa.array(flags, pa.bool_())

    return docs.filter(is_recognised(F.col("text").cast("binary")))
