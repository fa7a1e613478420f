"""Language identification with a byte-level bidirectional GRU.

The network classifies every byte, and a document's probabilities are the mean over all its bytes.
Texts are split into overlapping windows that are scored in batches, so the cost per byte does not
grow with text length, and a text's result does not depend on the other rows in its batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm import arrays, gru
from vigilake.llm.corpus import bounded_sample, draw, text_or_empty, with_text_analysis
from vigilake.llm.descent import adam

UNDETERMINED = "und"

_PASSAGE_BYTES = 512
_TRAINING_WINDOW = 48
_TRAINING_BATCH = 96
_LEARNING_RATE = 0.04
_WINDOW, _CONTEXT = 384, 16
# Windows per batch times the number of languages, sized so a step's arrays fit in the CPU cache.
_OUTPUTS_PER_STEP = 2048


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: gru.Network


def has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def fit_languages(
    labelled_docs: DataFrame, max_examples: int = 8000, units: int = 8, steps: int = 300
) -> LanguageModel:
    """Train on the columns `text` and `lang`, skipping rows without a language or a letter.

    Samples at most `max_examples` distinct texts, balanced across languages, and takes a passage of
    `_PASSAGE_BYTES` at a pseudorandom offset in each. The model depends only on this sample, so
    training is deterministic. Eight units distinguish a handful of languages; increase `units` and
    `steps` for many more.
    """
    valid_docs = labelled_docs.select("text", "lang").where(has_letter()).dropna()
    n_texts = F.approx_count_distinct("text")
    counts = valid_docs.groupBy("lang").agg(n_texts).limit(max_examples + 1).collect()
    if len(counts) > max_examples:
        raise ValueError("There are more languages than examples to learn them from.")
    languages = tuple(sorted(lang for lang, _ in counts))
    rng = np.random.default_rng(0)
    network = gru.init_network(max(len(languages), 1), units, rng)
    if languages:
        quota = max_examples / len(languages)
        rates = F.create_map(
            *(F.lit(item) for lang, n in counts for item in (lang, quota / n))
        )
        passages, labels = _sample_passages(
            valid_docs, rates[F.col("lang")], max_examples, languages
        )
        batches = _training_batches(passages, labels, rng)
        adam(
            network,
            lambda: gru.compute_gradients(network, *next(batches)),
            steps,
            _LEARNING_RATE,
        )
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its mean probability `score`, and `lang_shares` to every row of `docs`.

    `lang_shares` maps each language to the fraction of bytes assigned to it, which reveals
    mixed-language texts. A text that is null or has no letters gets `und` with score 0 and no
    shares, as does every text if the model has no languages. Ties are broken alphabetically.
    Each row is scored independently on `text` alone. The three output columns overwrite existing
    columns of the same names.
    """
    is_scorable = has_letter() & F.lit(bool(model.languages))
    languages = F.lit(list(model.languages or [UNDETERMINED]))
    max_prob = F.array_max("probabilities")
    top_language = languages[F.array_position("probabilities", max_prob) - 1]
    shares = F.map_filter(
        F.map_from_arrays(languages, "shares"), lambda _, share: share > 0
    )
    return with_text_analysis(
        docs,
        F.when(is_scorable, F.col("text")),
        partial(_pool_predictions, model.network),
        "probabilities array<double>, shares array<double>",
        lang_pred=F.when(max_prob > 0, top_language).otherwise(UNDETERMINED),
        score=F.least(max_prob, F.lit(1.0)),
        lang_shares=shares,
    )


def _sample_passages(
    docs: DataFrame, rate: Column, max_examples: int, languages: tuple[str, ...]
) -> tuple[pa.Array, np.ndarray]:
    """Sample rows and return one passage and the language index for each."""
    sample_hash = draw("text", "lang")
    n_starts = F.greatest(F.octet_length("text") - _PASSAGE_BYTES, F.lit(0)) + 1
    passage = F.substring(
        F.col("text").cast("binary"), sample_hash % n_starts + 1, _PASSAGE_BYTES
    )
    # Divide each hash by its language's sampling rate so the size limit keeps languages balanced.
    candidates = docs.select(passage, "lang", (sample_hash / rate).alias("ticket"))
    sample = bounded_sample(candidates, F.col("ticket"), 1.0, max_examples).collect()
    labels = [languages.index(row.lang) for row in sample]
    return pa.array([bytes(row[0]) for row in sample], pa.binary()), np.array(labels)


def _training_batches(
    passages: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows, balanced by language. Some switch passages mid-window."""
    data, offsets = arrays.flatten_bytes(passages)
    weights = 1 / np.bincount(labels)[labels]
    steps = np.arange(_TRAINING_WINDOW)[:, None]

    def sample_windows() -> tuple[np.ndarray, np.ndarray]:
        passage_idx = rng.choice(
            len(labels), _TRAINING_BATCH, p=weights / weights.sum()
        )
        text_starts = offsets[passage_idx]
        text_ends = offsets[passage_idx + 1]
        window_starts = rng.integers(text_starts - _CONTEXT, text_ends)
        return (
            _gather_windows(data, window_starts + steps, text_starts, text_ends),
            labels[passage_idx],
        )

    while True:
        switched = steps >= rng.integers(0, 4 * _TRAINING_WINDOW, _TRAINING_BATCH)
        yield tuple(
            np.where(switched, after, before)
            for before, after in zip(sample_windows(), sample_windows())
        )


def _gather_windows(
    data: np.ndarray,
    positions: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    """Return the bytes at `positions[step, window]`, padded outside each window's text."""
    in_bounds = (positions >= text_starts) & (positions < text_ends)
    return np.where(in_bounds, data.take(positions, mode="clip"), np.int16(gru.PAD))


def _pool_predictions(network: gru.Network, texts: pa.Array) -> list[pa.Array]:
    """Return each language's mean probability and share of assigned bytes for each text."""
    data, offsets = arrays.flatten_bytes(texts)
    sizes = np.diff(offsets)
    n_classes = len(network.bias)
    n_windows = -(-sizes // _WINDOW)
    text_idx = np.arange(len(sizes)).repeat(n_windows)
    window_starts = (
        offsets[text_idx]
        + arrays.concat_ranges(np.zeros_like(n_windows), n_windows) * _WINDOW
    )
    steps = np.arange(-_CONTEXT, _WINDOW + _CONTEXT)[:, None]
    sums = np.zeros((2, len(sizes), n_classes))
    batch_size = max(_OUTPUTS_PER_STEP // n_classes, 32)
    for start in range(0, len(text_idx), batch_size):
        batch_text_idx = text_idx[start : start + batch_size]
        positions = window_starts[start : start + batch_size] + steps
        symbols = _gather_windows(
            data, positions, offsets[batch_text_idx], offsets[batch_text_idx + 1]
        )
        probs = gru.predict_proba(network, symbols)[_CONTEXT:-_CONTEXT]
        is_valid = (symbols != gru.PAD)[_CONTEXT:-_CONTEXT, None]
        is_predicted = probs == probs.max(axis=1, keepdims=True)
        np.add.at(sums[0], batch_text_idx, (probs * is_valid).sum(axis=0).T)
        np.add.at(
            sums[1],
            batch_text_idx,
            (is_predicted & is_valid).sum(axis=0, dtype=np.int16).T,
        )
    means = sums / np.maximum(sizes, 1)[:, None]
    return [
        arrays.to_list_array(mean.ravel(), np.arange(len(sizes) + 1) * n_classes)
        for mean in means
    ]
