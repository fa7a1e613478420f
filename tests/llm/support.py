"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"

# Column names the operators use internally, plus some that need quoting or escaping.
CONFLICTING_COLUMNS = (
    *(
        "row_id",
        "row_hash",
        "own_0",
        "own_1",
        "key",
        "node",
        "size",
        "value",
        "name",
        "count",
    ),
    *(
        "found",
        "bytes",
        "offset",
        "line",
        "draw",
        "threshold",
        "hit_words",
        "a.b",
        "c`d",
    ),
)


def make_docs(*texts: str | None) -> DataFrame:
    return frame(enumerate(texts), DOCS_SCHEMA)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Append `CONFLICTING_COLUMNS` and `extra_columns` to `df`, each set to the literal "extra"."""
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def check_passthrough_and_collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that `CONFLICTING_COLUMNS` are unchanged, then return `columns` as sorted tuples."""
    result_rows = df.collect()
    assert all(
        row[name] == "extra" for row in result_rows for name in CONFLICTING_COLUMNS
    )
    return sort_by_id(tuple(row[name] for name in columns) for row in result_rows)


def sort_by_id(records) -> list[tuple]:
    return sorted(
        records, key=lambda record: (record[0] is None, record[0] or 0, repr(record))
    )


def words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def label_components(n_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels
