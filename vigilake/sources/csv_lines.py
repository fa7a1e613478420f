"""Read CSV exports as one row per record, with `file_id`, `header` and `fields` columns.

Spark's CSV reader maps columns by position and uses a single header for all files. Exports from
different sources and years may reorder or omit columns, so each record here carries the header of
its source file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from vigilake.functions.delimited import (
    split_csv_fields,
    split_csv_lines,
    ends_inside_quotes,
)
from vigilake.operators.joins import lookup_join
from vigilake.sources import files
from vigilake.workspace import checkpoint, materialize

_BLOCK_KEY = ["file_id", "block"]


def read_csv_lines(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read records from raw files, or a packed table filtered by `kind` (`logs` or `resources`)."""
    if not files.is_table(path):
        return _read_raw_lines(spark, path)
    files_df = files.read_packed_files(spark, path, "csv_files")
    return split_bodies(files_df.where(F.col("kind") == kind))


def split_bodies(files_df: DataFrame) -> DataFrame:
    """Split the CSV text in `body` into one row per record."""
    return (
        files.repartition_small_scan(files_df)
        .select("file_id", split_csv_lines(F.col("body")).alias("lines"))
        .withColumn("header", split_csv_fields(F.get("lines", 0)))
        .select(
            "file_id", "header", F.posexplode_outer("lines").alias("number", "line")
        )
        .where(F.col("number") > 0)
        .select("file_id", "header", split_csv_fields(F.col("line")).alias("fields"))
    )


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV files block by block, so files of any size are supported.

    A first pass extracts each file's header and detects line breaks inside quotes. Only files with
    such multiline records are shuffled, to reassemble those records.
    """
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    in_first_block = F.col("_metadata.file_block_start") == 0
    line_order = F.when(in_first_block, F.monotonically_increasing_id()).alias("order")
    file_metadata = checkpoint(
        lines_df.where(_has_content())
        .select(files.raw_file_id(), "value", line_order)
        .groupBy("file_id")
        .agg(
            _parse_fields(F.min_by("value", "order")).alias("header"),
            F.bool_or(ends_inside_quotes(F.col("value"))).alias("has_breaks"),
        ),
        width=F.max(F.size("header")),
        with_breaks=F.collect_list(F.when(F.col("has_breaks"), F.col("file_id"))),
    )
    is_multiline = files.raw_file_id().isin(list(file_metadata.metrics["with_breaks"]))
    field_names = [f"field_{i}" for i in range(file_metadata.metrics["width"] or 1)]
    schema = ", ".join(f"{name} string" for name in field_names)
    csv_df = spark.read.csv(
        path, schema, header=True, escape='"', recursiveFileLookup=True
    )
    records_df = csv_df.where(~is_multiline).select(
        files.raw_file_id(), F.array(*field_names).alias("fields")
    )
    if file_metadata.metrics["with_breaks"]:
        records_df = records_df.union(_reassemble_records(lines_df.where(is_multiline)))
    return lookup_join(
        records_df, file_metadata.select("file_id", "header"), ["file_id"]
    )


def _reassemble_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble physical lines into CSV records, returning `file_id` and `fields`.

    The quote state at the end of a line is either determined by that line alone (`fixed`), or by
    the previous state and whether the line toggles it (`flips`). The same holds for entire blocks,
    so one row per block is enough to compute each block's initial quote state and record offset.
    """
    value = F.col("value")
    opens_quote, stays_quoted = (
        ends_inside_quotes(F.concat(F.lit(prefix), value)) for prefix in ("", '"')
    )
    transitions_df = lines_df.select(
        files.raw_file_id(),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("order"),
        value,
        (opens_quote & ~stays_quoted).alias("flips"),
        F.when(opens_quote == stays_quoted, opens_quote).alias("fixed"),
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("order")
    transitions_df = materialize(
        _compose_quote_transitions(transitions_df, block_window)
    )
    joined_df = lookup_join(
        transitions_df, _block_start_states(transitions_df), _BLOCK_KEY
    )
    in_quotes = _ends_inside_quotes(F.col("begins_inside"))
    record_number = F.col("lines_before") + _exclusive_running_sum(
        (~in_quotes).cast("int"), block_window
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "order", value)))
    return (
        joined_df.where(in_quotes | _has_content())
        .withColumn("number", record_number)
        .where(F.col("number") > 0)
        .groupBy("file_id", "number")
        .agg(F.array_join(sorted_lines["value"], "\n").alias("line"))
        .select("file_id", _parse_fields(F.col("line")).alias("fields"))
    )


def _block_start_states(transitions_df: DataFrame) -> DataFrame:
    """Compute each block's initial state.

    Returns the quote state (`begins_inside`) and the number of complete records preceding the
    block (`lines_before`).
    """

    def count_record_ends(starts_in_quotes: bool) -> Column:
        return F.count_if(
            ~_ends_inside_quotes(F.lit(starts_in_quotes)) & _has_content()
        )

    blocks_df = transitions_df.groupBy(*_BLOCK_KEY).agg(
        *(F.max_by(name, "order").alias(name) for name in ("flips", "fixed")),
        count_record_ends(True).alias("from_inside"),
        count_record_ends(False).alias("from_outside"),
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    starts_in_quotes = F.lag(_ends_inside_quotes(F.lit(False)), default=False).over(
        file_window
    )
    record_count = F.when(F.col("begins_inside"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    return (
        _compose_quote_transitions(blocks_df, file_window)
        .withColumn("begins_inside", starts_in_quotes)
        .select(
            *_BLOCK_KEY,
            "begins_inside",
            _exclusive_running_sum(record_count, file_window).alias("lines_before"),
        )
    )


def _compose_quote_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Make `flips` and `fixed` cumulative over `window`, up to and including the current row."""
    flips = F.col("flips")
    parity_df = transitions_df.withColumn(
        "flips", F.count_if(flips).over(window) % 2 == 1
    )
    last_fixed = F.last(F.col("fixed") != flips, ignorenulls=True).over(window)
    return parity_df.withColumn("fixed", last_fixed != flips)


def _ends_inside_quotes(starts_in_quotes: Column) -> Column:
    return F.coalesce("fixed", F.col("flips") != starts_in_quotes)


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value


def _has_content() -> Column:
    return ~F.col("value").isin("", "\r")


def _parse_fields(line: Column) -> Column:
    return split_csv_fields(F.rtrim(line, F.lit("\r")))
