"""Toxicity scoring with a linear classifier on character n-grams.

Each feature is an n-gram's saturated term frequency (TF), scaled by its naive Bayes log-count ratio
between toxic and clean texts (Wang and Manning, 2012). Logistic regression on the scaled features
effectively regularizes n-grams weakly if naive Bayes finds them discriminative, and heavily if not.

Saturated TF is 1 for a single occurrence and stays below 5. A repeated insult therefore outweighs
an accidental match inside a harmless word, but no n-gram can dominate just because a text is long.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm import arrays
from vigilake.llm.corpus import bounded_sample, draw, text_or_empty, with_text_analysis
from vigilake.llm.descent import adam, logistic
from vigilake.workspace import checkpoint, materialize

_SHORTEST, _LONGEST = 4, 7
_HASH_BITS = 22
# 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
# Critical value of the G-test at p = 0.001.
_MIN_G_STATISTIC = 10.83
_SMOOTHING = 2.0
# TF values are quantized in steps of 1 / _UNIT so that each fits in a byte and sums are exact.
_STRONGEST, _UNIT = 5, 51
_STEPS, _BATCH, _LEARNING_RATE = 500, 512, 0.03
# The intercept is learned through a constant feature, scaled to match a large log-count ratio.
_CONSTANT = 10.0


class ToxicityModel(NamedTuple):
    """Selected n-gram hashes, their log-odds weights for a single occurrence, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 4096,
    l2_penalty: float = 4.0,
) -> ToxicityModel:
    """Train on the full texts in `docs_df`, joined to their `toxic` labels (0 or 1) on `doc_id`.

    Samples at most `max_examples` labeled rows and selects the `max_features` n-grams whose counts
    differ most significantly between classes. Other label values and null IDs are skipped, and
    duplicate labels count once. If either class is missing, every text gets the same score.
    """
    valid_labels_df = labels_df.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    fraction = max_examples / max(valid_labels_df.count(), 1)
    sampled_labels_df = bounded_sample(
        valid_labels_df, draw("doc_id"), fraction, max_examples
    )
    joined_df = docs_df.select("doc_id", _padded_text()).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = materialize(joined_df.select("toxic", "text"))
    grams, ratios = _select_ngrams(examples_df, max_features)

    vectorize = partial(_compressed_vectors, grams)
    features_df = with_text_analysis(
        examples_df, F.col("text"), vectorize, "zip binary", features=F.col("zip")
    )
    train_df = features_df.select("features", "toxic").orderBy(
        draw("features"), "toxic"
    )
    weights, intercept = _fit_logistic_regression(
        train_df.limit(max_examples).toArrow(), ratios, l2_penalty
    )
    return ToxicityModel(grams, weights * ratios, intercept)


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, and `predicted`, which is 1 if `score >= threshold`.

    Each row is scored independently on its full `text`. A null or empty text has no n-grams and is
    scored on the intercept alone. Existing columns with the same names are overwritten.
    """
    score = F.col("probability")
    return with_text_analysis(
        docs_df,
        _padded_text(),
        partial(_score_texts, model),
        "probability double",
        score=score,
        predicted=(score >= threshold).cast("int"),
    )


def _padded_text() -> Column:
    """Pad the text with spaces so that its first and last words also have word boundaries."""
    return F.concat(F.lit(" "), F.make_valid_utf8(text_or_empty()), F.lit(" ")).alias(
        "text"
    )


def _extract_ngrams(
    texts: pa.Array, vocab_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the text index, hash and saturated TF of each distinct n-gram in each text.

    If `vocab_mask` is given, only n-grams for which `vocab_mask[hash]` is true are included.
    """
    code_points, offsets = arrays.flatten_code_points(pc.utf8_lower(texts))
    code_points = np.maximum(code_points, ord(" "))
    text_idx = np.arange(len(texts)).repeat(np.diff(offsets))
    rolling_hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for size in range(1, _LONGEST + 1):
        rolling_hashes = (
            rolling_hashes[:-1] + code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size >= _SHORTEST:
            hashes = rolling_hashes >> (32 - _HASH_BITS)
            starts = (
                np.arange(len(hashes))
                if vocab_mask is None
                else vocab_mask.take(hashes).nonzero()[0]
            )
            starts = starts[text_idx[starts] == text_idx[starts + size - 1]]
            keys.append(text_idx[starts] << _HASH_BITS | hashes[starts])
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts, counts = arrays.runs(sorted_keys)
    term_freqs = _UNIT * _STRONGEST * counts // (counts + _STRONGEST - 1)
    return *np.divmod(sorted_keys[run_starts], 1 << _HASH_BITS), term_freqs.astype(
        np.int32
    )


def _select_ngrams(
    examples_df: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the top n-grams by G statistic, and their log-count ratios."""
    num_tasks = examples_df.sparkSession.sparkContext.defaultParallelism
    partial_sums_df = examples_df.coalesce(num_tasks).mapInArrow(
        _sum_ngrams_by_class, "gram long, clean int, toxic int"
    )
    sums = {name: F.sum(name) for name in ("clean", "toxic")}
    counts = checkpoint(
        partial_sums_df.groupBy("gram").agg(*sums.values()).toDF("gram", *sums), **sums
    )
    totals = counts.metrics
    if not all(totals.values()):
        return np.empty(0, np.int64), np.empty(0)
    g_statistic, log_rates = F.lit(0), {}
    for name, total in totals.items():
        count = F.col(name)
        class_fraction = total / sum(totals.values())
        expected = (F.col("clean") + F.col("toxic")) * class_fraction
        g_statistic += 2 * count / _UNIT * F.log(F.greatest(count, F.lit(1)) / expected)
        log_rates[name] = F.log((count + _UNIT * _SMOOTHING * class_fraction) / total)
    top_df = (
        counts.frame.where(g_statistic >= _MIN_G_STATISTIC)
        .orderBy(-g_statistic, "gram")
        .limit(max_features)
    )
    rows = sorted(
        top_df.select("gram", log_rates["toxic"] - log_rates["clean"]).collect()
    )
    return np.array([gram for gram, _ in rows], np.int64), np.array(
        [ratio for _, ratio in rows]
    )


def _sum_ngrams_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each n-gram's saturated TF separately over the clean and toxic examples."""
    counts = np.zeros(2 << _HASH_BITS, np.int32)
    for batch in arrays.split_batches_by_size(batches, "text", 1 << 18):
        text_idx, hashes, term_freqs = _extract_ngrams(batch["text"])
        np.add.at(
            counts,
            batch["toxic"].to_numpy()[text_idx] << _HASH_BITS | hashes,
            term_freqs,
        )
    clean, toxic = counts.reshape(2, -1)
    (grams,) = (clean | toxic).nonzero()
    yield pa.record_batch({"gram": grams, "clean": clean[grams], "toxic": toxic[grams]})


def _extract_features(grams: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Run `_extract_ngrams` restricted to `grams`, replacing each hash with its index in `grams`."""
    vocab_mask = np.zeros(1 << _HASH_BITS, bool)
    vocab_mask[grams] = True
    text_idx, hashes, term_freqs = _extract_ngrams(texts, vocab_mask)
    return text_idx, np.searchsorted(grams, hashes), term_freqs


def _compressed_vectors(grams: np.ndarray, texts: pa.Array) -> list[pa.Array]:
    """Encode each text as one TF byte per n-gram in `grams`, compressed since most are zero."""
    text_idx, feature_idx, term_freqs = _extract_features(grams, texts)
    vectors = np.zeros((len(texts), len(grams)), np.uint8)
    vectors[text_idx, feature_idx] = term_freqs
    return [
        pa.array(
            [zlib.compress(vector.tobytes(), 1) for vector in vectors], pa.binary()
        )
    ]


def _fit_logistic_regression(
    sample: pa.Table, ratios: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression of `toxic` on TF `features` scaled by `ratios`."""
    if not len(sample):
        return ratios, -np.inf
    labels = sample["toxic"].to_numpy()
    rng = np.random.default_rng(0)
    scales = np.append(ratios, _CONSTANT).astype(np.float32) / _UNIT
    weights = np.zeros_like(scales)
    term_freqs = np.full((len(sample), len(scales)), _UNIT, np.uint8)
    for row, vector in zip(term_freqs, sample["features"].to_pylist()):
        row[:-1] = np.frombuffer(zlib.decompress(vector), np.uint8)

    def compute_gradients() -> list[np.ndarray]:
        batch_idx = rng.choice(len(sample), min(_BATCH, len(sample)), replace=False)
        features = term_freqs[batch_idx] * scales
        errors = (logistic(features @ weights) - labels[batch_idx]).astype(np.float32)
        return [errors @ features / len(batch_idx) + l2_penalty * weights / len(sample)]

    adam([weights], compute_gradients, _STEPS, _LEARNING_RATE)
    return weights[:-1], _CONSTANT * float(weights[-1])


def _score_texts(model: ToxicityModel, texts: pa.Array) -> list[pa.Array]:
    text_idx, feature_idx, term_freqs = _extract_features(model.grams, texts)
    contributions = model.weights[feature_idx] * term_freqs / _UNIT
    return [
        pa.array(
            logistic(np.bincount(text_idx, contributions, len(texts)) + model.intercept)
        )
    ]
