"""Column expressions for splitting CSV text into lines and fields and parsing field values."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\n]*+"
_LINE_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_INTEGER_PATTERN = r"\A(-?\d+)(?:\.0)?\z"


def split_csv_lines(body: Column) -> Column:
    """Split CSV text into non-empty lines, preserving line breaks inside quoted fields."""
    text = F.ltrim(body, F.lit("\ufeff"))
    lines = F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 0)
    ).otherwise(F.split(text, "\n"))
    return F.array_remove(
        F.transform(lines, lambda line: F.rtrim(line, F.lit("\r"))), ""
    )


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a physical line ends inside a quoted field, starting a multiline record."""
    closed_field_pattern = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'
    return line.contains('"') & ~line.rlike(
        rf"\A{closed_field_pattern}(?:,{closed_field_pattern})*+\z"
    )


def format_csv_line(*fields: Column) -> Column:
    """Format string fields as a CSV line with minimal quoting. Nulls become empty fields."""

    def format_field(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        needs_quoting = reduce(or_, map(field.contains, ',"\r\n'))
        return F.when(needs_quoting, quoted).otherwise(F.coalesce(field, F.lit("")))

    return F.concat_ws(",", *map(format_field, fields))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted).otherwise(field)


def parse_boolean(text: Column) -> Column:
    """Parse `true` or `false` case-insensitively, returning null for anything else.

    A cast would also accept `yes`, `1` and surrounding whitespace.
    """
    lowercased = F.lower(text)
    return F.when(lowercased == "true", True).when(lowercased == "false", False)


def format_boolean(flag: Column) -> Column:
    return F.when(flag, "True").when(~flag, "False")


def parse_port(text: Column) -> Column:
    """Parse a 32-bit integer, or return null. Accepts `22.0`, as exported from float columns."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("int")
