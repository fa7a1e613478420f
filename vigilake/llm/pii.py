"""PII detection and redaction using only built-in DataFrame functions.

Candidate generators produce overlapping spans with high recall. Well-formed addresses, card numbers
and phone numbers are marked certain. Gradient-boosted trees score the other spans on format and
context features, and a per-kind threshold on the calibrated probability selects them. The trees run
as one SQL expression on each row's array of spans, so the corpus is read once and never shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm import boosting
from vigilake.llm.corpus import PassthroughColumns, bounded_sample, draw, text_or_empty
from vigilake.llm.descent import logistic
from vigilake.llm.expressions import let, prefix_scan
from vigilake.llm.pii_candidates import KINDS, N_FEATURES, find_candidates
from vigilake.workspace import materialize

_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiModel:
    trees: list[boosting.Tree]
    slope: float
    offset: float
    thresholds: list[float]


def fit_pii(
    annotated: DataFrame,
    precision: float = 0.98,
    max_examples: int = 20_000,
    n_trees: int = 40,
    depth: int = 4,
) -> PiiModel:
    """Train a PII model on rows of `text` and ground-truth spans `pii` (`kind`, `start`, `end`).

    At most `max_examples` candidates are sampled. Candidates from a quarter of the texts are held
    out to calibrate the trees and to find each kind's lowest threshold, from 0.5 up, that reaches
    `precision`. If a kind never reaches it or has no examples, only its certain spans are detected.
    """
    texts = materialize(annotated.select(text_or_empty().alias("text"), "pii"))
    candidates = texts.select(
        "*", F.inline_outer(find_candidates(F.col("text")))
    ).where("NOT certain")
    matches_annotation = F.exists(
        "pii",
        lambda span: (span["kind"] == _kind_name(F.col("kind")))
        & (span["start"] == F.col("start"))
        & (span["end"] == F.col("end")),
    )
    examples = materialize(
        candidates.select(
            "features",
            F.nvl(matches_annotation, F.lit(False)).alias("label"),
            (draw("text") % _CALIBRATION_FOLDS == 0).alias("held_out"),
            "kind",
            draw("text", "start", "end", "kind").alias("ticket"),
        )
    )
    sample_rate = max_examples / max(examples.count(), 1)
    sample = bounded_sample(
        examples, F.col("ticket"), sample_rate, max_examples
    ).collect()
    features = np.array([row.features for row in sample], int).reshape(-1, N_FEATURES)
    labels, held_out, kinds = (
        np.array([row[1:4] for row in sample], int).reshape(-1, 3).T
    )
    held_out = held_out == 1

    trees = boosting.fit_trees(features[~held_out], labels[~held_out], n_trees, depth)
    margins = boosting.predict_margins(trees, features[held_out])
    labels, kinds = labels[held_out], kinds[held_out]
    slope, offset = boosting.fit_calibration(margins, labels)
    probabilities = logistic(slope * margins + offset)
    kind_masks = [kinds == kind for kind in range(len(KINDS))]
    thresholds = [
        _calibrate_threshold(probabilities[mask], labels[mask], precision)
        for mask in kind_masks
    ]
    return PiiModel(trees, slope, offset, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return `docs` with the detected spans in `pii` and the redacted text in `redacted`.

    A span has a `kind`, `start` and exclusive `end` in code points, and is `certain` or has the
    model's `probability`. Spans are sorted by start, then by the order of `KINDS`. Certain spans
    are always kept; a predicted span is dropped if another span contains it. In `redacted`, each
    span is replaced by its kind in brackets.

    Null text is treated as empty. Each row is scored independently using only `text`, and the two
    output columns overwrite existing columns with the same names.
    """
    margin = boosting.margin_sql(model.trees, "one.features")
    probability = f"1 / (1 + exp(-({model.slope!r}D * ({margin}) + {model.offset!r}D)))"
    scored = F.expr(
        "transform(pii, one -> struct(one.start, one.kind, one.end, one.certain,"
        f" if(one.certain, 1D, {probability}) AS probability))"
    )
    thresholds = F.lit(model.thresholds)
    selected = F.filter(
        scored,
        lambda span: span["certain"]
        | (span["probability"] >= thresholds[span["kind"]]),
    )
    named_spans = F.transform(
        F.sort_array(_drop_nested_spans(selected)),
        lambda span: span.withField("kind", _kind_name(span["kind"])),
    )
    passthrough = PassthroughColumns(docs, ["pii", "redacted"])
    return passthrough.restore(
        passthrough.select(text_or_empty().alias("text"))
        .withColumn("pii", find_candidates(F.col("text")))
        .withColumn("pii", named_spans)
        .withColumn("redacted", let(F.col("pii"), partial(_redact, F.col("text"))))
    )


def _kind_name(kind: Column) -> Column:
    return F.lit(list(KINDS))[kind]


def _calibrate_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.linspace(0.5, 0.99, 50):
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= precision:
            return float(threshold)
    return np.inf


def _drop_nested_spans(spans: Column) -> Column:
    """Drop uncertain spans contained in another span; for equal ranges, keep the most probable."""

    def with_sort_key(span: Column) -> Column:
        sort_key = F.struct(
            span["start"], -span["end"], ~span["certain"], -span["probability"]
        )
        return F.struct(sort_key.alias("order"), span.alias("span"))

    def drop_contained(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["certain"]
            | (span["end"] > F.zeroifnull(F.get(max_ends, i - 1))),
        )

    return let(
        F.sort_array(F.transform(spans, with_sort_key))["span"],
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            partial(drop_contained, sorted_spans),
        ),
    )


def _redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its kind in brackets.

    Slicing a character array keeps the run time linear regardless of the number of spans.
    """

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.array_join(F.slice(characters, start + 1, length), "")

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            label = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["end"] > prev_end,
                F.concat(slice_text(prev_end, span["start"]), label),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    redacted = let(
        F.split(text, ""),
        lambda characters: let(
            prefix_scan(spans["end"], F.greatest), partial(replace_spans, characters)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
