"""JSON parsing that rejects invalid syntax but tolerates schema mismatches."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructType

from vigilake.functions import large_documents

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(large_documents)


def split_document(body: Column, schema: str) -> Column:
    """Parse JSON into an array of chunks, each with an `offset` and a partial `document`.

    This Python UDF avoids the limits of `parse_document` but is several times slower, so use it
    only as a fallback for documents that `parse_document` rejects.
    """
    document_type = to_arrow_type(StructType.fromDDL(schema))

    def split(bodies: pa.Array) -> pa.Array:
        return large_documents.split_documents(document_type, bodies)

    return F.arrow_udf(
        split, from_arrow_type(pa.list_(large_documents.chunk_type(document_type)))
    )(body)


def parse_document(body: Column, schema: str) -> Column:
    """Parse `body` into a `schema` struct, or return null unless it is one complete JSON object.

    Also returns null beyond Spark's parser limits, such as 128 MiB or a nesting depth of 1,000.

    The text is parsed as a variant and then cast, so a type mismatch nulls only the affected
    value, whereas `from_json` would drop the entire enclosing array.

    Spark's parser ignores trailing content after the first value. To detect it, the body is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is the second
    element only if the body is exactly one JSON value.
    """
    sentinel = F.xxhash64(body)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), sentinel, F.lit("]"))
    )

    def extract_document(parsed: Column) -> Column:
        sentinel_matches = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(
            sentinel_matches, F.try_variant_get(parsed, "$[0]", f"struct<{schema}>")
        )

    # Bind the variant to a lambda variable so that it is parsed once despite being read twice.
    return F.transform(F.array(wrapped), extract_document)[0]
