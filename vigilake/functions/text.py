"""String predicates, normalization and template formatting."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def has_text(text: Column) -> Column:
    """Check that `text` is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def join_sorted(values: Column) -> Column:
    """Sort an array of strings by code point and join it into a comma-separated string."""
    return F.array_join(F.sort_array(values), ", ")


def format_template(template: str, **values: Column | int | str) -> Column:
    """Fill each `{name}` in `template` from `values`, falling back to the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(
                (F.lit(values[name]) if name in values else F.col(name)).cast("string")
            )
    return F.concat(*parts)
