"""Shared helpers for corpus operators: row keys, deterministic hashing and bounded sampling."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.llm import arrays

ROW_KEY = ["row_id", "row_hash"]
SAMPLE_HASH_BITS = 60

_MAX_ID = 2**63 - 1
_SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def row_key() -> list[Column]:
    """Return a join key of two non-null integers that handles null and duplicate IDs.

    Keys sort in `doc_id` order, nulls last. Only rows with the same ID and text share a key.
    """
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    row_hash = F.xxhash64(F.isnull("doc_id"), text_or_empty())
    return [column.alias(name) for column, name in zip((row_id, row_hash), ROW_KEY)]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row key, `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(*row_key(), "doc_id", text_or_empty().alias("text"))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `docs` to `results`, which must have at most one row per row key.

    Result columns replace existing columns of the same name. Spark prunes unused columns before
    the shuffle.
    """
    result_cols = [name for name in results.columns if name not in ROW_KEY]
    passthrough = PassthroughColumns(docs, result_cols)
    return passthrough.restore(
        passthrough.select(*row_key()).join(results, ROW_KEY, "left")
    )


def select_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each row key in `keys`."""
    passthrough = PassthroughColumns(docs)
    return passthrough.restore(
        passthrough.select(*row_key())
        .join(keys, ROW_KEY, "semi")
        .dropDuplicates(ROW_KEY)
    )


def with_text_analysis(
    docs: DataFrame,
    text: Column,
    analyze: Callable[[pa.Array], list[pa.Array]],
    schema: str,
    **output_cols: Column,
) -> DataFrame:
    """Add columns computed independently for each text, without a shuffle.

    `analyze` maps a few megabytes of `text` at a time to the columns of `schema`. `output_cols`
    are expressions over those columns and replace any columns of the same name in `docs`.
    """
    return_type = StructType.fromDDL(schema)
    field_names = return_type.names

    def analyze_batch(texts: pa.Array) -> pa.Array:
        slices = arrays.split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(analyze(s[0]), field_names) for s in slices]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its output.
    results = F.arrow_udf(analyze_batch, return_type).asNondeterministic()(text)
    passthrough = PassthroughColumns(docs, list(output_cols))
    return passthrough.restore(
        passthrough.select(results.alias("found"))
        .select("*", "found.*")
        .withColumns(output_cols)
    )


class PassthroughColumns:
    """Pass input columns through an operator under temporary aliases to avoid name collisions."""

    def __init__(self, rows: DataFrame, added_cols: Sequence[str] = ()):
        aliases = [f"own_{index}" for index in range(len(rows.columns))]
        self._rows, self._added = rows, added_cols
        self._names = {
            alias: name
            for alias, name in zip(aliases, rows.columns)
            if name.lower() not in added_cols
        }

    def select(self, *cols: Column | str) -> DataFrame:
        escaped_names = {
            alias: name.replace("`", "``") for alias, name in self._names.items()
        }
        aliased_cols = [
            F.col(f"`{name}`").alias(alias) for alias, name in escaped_names.items()
        ]
        return self._rows.select(*aliased_cols, *cols)

    def restore(self, result: DataFrame) -> DataFrame:
        """Select the input columns under their original names, followed by the added columns."""
        return result.select(*self._names, *self._added).toDF(
            *self._names.values(), *self._added
        )


def draw(*cols: Column | str) -> Column:
    """Return a deterministic sampling hash of `cols` in [0, 2 ** SAMPLE_HASH_BITS)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - SAMPLE_HASH_BITS)


def bounded_sample(
    rows: DataFrame, sample_hash: Column, fraction: float, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct rows from the lowest `fraction` of the hash range.

    `sample_hash` must come from `draw`. Filtering by `fraction` first means that only about
    `max_rows` rows reach the sort that enforces the limit.
    """
    return (
        rows.where(sample_hash / 2.0**SAMPLE_HASH_BITS <= fraction)
        .distinct()
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
