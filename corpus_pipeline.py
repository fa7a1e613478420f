"""Build a training mix from raw documents in five stages, materializing each stage's output.

Each stage consumes the full output of the previous one. All but the last preserve the input
schema, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.llm import mixing
from vigilake.llm.corpus import PassthroughColumns, read_table
from vigilake.llm.decontamination import find_contamination
from vigilake.llm.exact_dedup import drop_exact_duplicates
from vigilake.llm.jaccard_join import drop_near_duplicates
from vigilake.llm.language import fit_languages, has_letter, identify_languages
from vigilake.llm.queries import SOURCE_WEIGHTS
from vigilake.llm.scratch import write_table
from vigilake.workspace import scratch_path

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages.

    If the corpus has no language labels, only documents without letters are dropped.
    """
    passthrough = PassthroughColumns(docs)
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(has_letter())
    scored_df = identify_languages(passthrough.select("text"), model)
    return passthrough.restore(scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table."""
    passthrough = PassthroughColumns(docs)
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(passthrough.select("doc_id", "text"), benchmark_df)
    return passthrough.restore(flagged_df.where("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their weights, with one row per document and `epoch`."""
    sized_df = mixing.count_words(docs)
    plan = mixing.plan_mix(sized_df, mixing.cyclic_weights(sized_df, SOURCE_WEIGHTS))
    passthrough = PassthroughColumns(docs, ["epoch"])
    return passthrough.restore(
        mixing.explode_copies(
            mixing.apply_mix(passthrough.select("doc_id", "source"), plan)
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each to a new `output_dir/<stage>`."""
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
