"""Queries that run each operator on a directory of Parquet tables with production settings.

Results contain counts and digests instead of full text, so two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.llm import mixing
from vigilake.llm.corpus import read_table, text_or_empty
from vigilake.llm.decontamination import find_contamination
from vigilake.llm.exact_dedup import mark_exact_duplicates
from vigilake.llm.expressions import total_span_length
from vigilake.llm.jaccard_join import find_near_duplicates
from vigilake.llm.language import fit_languages, identify_languages
from vigilake.llm.line_dedup import remove_repeated_lines
from vigilake.llm.pii import find_pii, fit_pii
from vigilake.llm.pii_candidates import BASE_KINDS
from vigilake.llm.pii_surrogates import generate_synthetic_documents
from vigilake.llm.repeats import remove_repeats
from vigilake.llm.toxicity import fit_toxicity, score_toxicity
from vigilake.llm.url_filter import apply_url_rules

SOURCE_WEIGHTS = (5, 2, 1)
PASSAGE_WORDS = 50
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `taken` from each document by a corpus-sized weighted mix."""
    sized_docs = mixing.count_words(read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(
        sized_docs, mixing.cyclic_weights(sized_docs, SOURCE_WEIGHTS)
    )
    words_taken = (F.col("size") * F.col("copies")).alias("taken")
    mixed = mixing.apply_mix(sized_docs, plan)
    return mixed.select(
        "doc_id", "size", "source_size", "target", words_taken, "source", "copies"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once.

    `n_repeated_words` counts the words in repeated 50-word passages, whether removed or not.
    """
    docs = read_table(spark, data_dir, "documents")
    return remove_repeats(docs, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length(F.col("removed")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        total_span_length(F.col("passages")).alias("n_repeated_words"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding `held_out` documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~_is_held_out()))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding `held_out` labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~_is_held_out())))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing near duplicates of earlier lines."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_removed", digest)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster based on five-word shingles."""
    clustered = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document retained among its exact duplicates."""
    docs = read_table(spark, data_dir, "documents")
    marked_docs = mark_exact_duplicates(
        docs.withColumn("text_sha256", F.sha2(text_or_empty(), 256))
    )
    return marked_docs.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts of certain spans and a list of all spans."""
    detections = find_pii(
        read_table(spark, data_dir, "documents"),
        fit_pii(generate_synthetic_documents(spark)),
    )
    certain_spans = F.filter("pii", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(certain_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def _is_held_out() -> Column:
    """Flag the quarter of the documents reserved for evaluation and excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")
