"""Fallback parser for JSON documents that Spark rejects, reading one array element at a time.

Spark's parser limits document size, string and number length, and nesting depth. This parser
runs on the executors, has no such limits, and keeps only the fields defined in the schema.
"""

import json
import re
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from itertools import accumulate, islice
from typing import Any

import pyarrow as pa

_ELEMENTS_PER_PIECE = 10_000
# Deeper than any schema, but well below Python's recursion limit.
_MAX_DEPTH = 64

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_BRACKET_OR_QUOTE_PATTERN = re.compile(r'[\[\]{}"]')
_INTEGER_PATTERN = re.compile(r"\s*[+-]?[0-9]+\s*")
# The strings that Spark accepts when casting to boolean.
_BOOLEAN_LITERALS = {
    **dict.fromkeys(["t", "true", "y", "yes", "1"], True),
    **dict.fromkeys(["f", "false", "n", "no", "0"], False),
}


def chunk_type(document: pa.StructType) -> pa.StructType:
    return pa.struct({"offset": pa.int32(), "document": document})


def split_documents(document: pa.StructType, bodies: pa.Array) -> pa.Array:
    """Parse each body into a list of chunks, or null unless it is one complete JSON object.

    All fields of `document` must be lists. Each chunk holds a slice of one list. Its `offset` is
    the number of preceding elements in that list and in the lists of earlier fields.
    """
    chunk_schema = chunk_type(document)

    def parse_body(body: bytes | None) -> list[pa.Array]:
        try:
            return (
                _parse_chunks(body.decode(errors="replace"), chunk_schema)
                if body
                else []
            )
        except json.JSONDecodeError:
            return []

    chunk_lists = [parse_body(body.as_py()) for body in bodies.cast(pa.large_binary())]
    all_chunks = pa.concat_arrays(
        [
            pa.array([], chunk_schema),
            *(chunk for chunks in chunk_lists for chunk in chunks),
        ]
    )
    offsets = pa.array([0, *accumulate(map(len, chunk_lists))], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, all_chunks, mask=pa.array([not chunks for chunks in chunk_lists])
    )


def _parse_chunks(text: str, kind: pa.StructType) -> list[pa.Array]:
    document = kind.field("document").type
    chunks_by_field = {field.name: [] for field in document}
    reader = _JsonReader(text)
    for _ in reader.members("{", "}"):
        key = reader.key()
        if key in chunks_by_field and reader.peek() == "[":
            element_type = document.field(key).type.value_type
            values = (
                _cast_to_type(reader.value(), element_type)
                for _ in reader.members("[", "]")
            )
            batches = iter(lambda: list(islice(values, _ELEMENTS_PER_PIECE)), [])
            chunks_by_field[key] = [
                (len(batch), pa.array([{key: batch}], document)) for batch in batches
            ]
        else:
            reader.value()
            chunks_by_field.get(key, []).clear()
    reader.expect("")
    all_chunks = [chunk for chunks in chunks_by_field.values() for chunk in chunks]
    sizes, arrays = zip(*all_chunks or [(0, pa.array([{}], document))])
    return [
        pa.StructArray.from_arrays(
            [pa.array([offset], pa.int32()), array], fields=list(kind)
        )
        for offset, array in zip(accumulate(sizes, initial=0), arrays)
    ]


def _reject_constant(constant: str) -> None:
    raise json.JSONDecodeError("Not a JSON value", constant, 0)


def _parse_decimal(text: str) -> Decimal | None:
    try:
        return Decimal(text)
    except InvalidOperation:
        return None


class _JsonReader:
    """A cursor over JSON text that decodes one complete value at a time."""

    def __init__(self, text: str) -> None:
        self._text, self._at = text, 0
        self._json = json.JSONDecoder(
            parse_float=_parse_decimal,
            parse_int=_parse_decimal,
            parse_constant=_reject_constant,
        )

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at the end of input."""
        self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
        return self._text[self._at : self._at + 1]

    def expect(self, *marks: str) -> str:
        if (token := self.peek()) not in marks:
            raise json.JSONDecodeError(
                f"Expecting one of {marks}", self._text, self._at
            )
        self._at += len(token)
        return token

    def members(self, opening: str, closing: str) -> Iterator[None]:
        """Yield before each member of an object or array. The caller must consume the member."""
        self.expect(opening)
        token = self.expect(closing) if self.peek() == closing else ","
        while token == ",":
            yield
            token = self.expect(",", closing)

    def key(self) -> str:
        self.expect('"')
        key, self._at = json.decoder.scanstring(self._text, self._at)
        self.expect(":")
        return key

    def value(self) -> Any:
        self.peek()
        try:
            value, self._at = self._json.raw_decode(self._text, self._at)
        except RecursionError:
            return self._deep_value()
        return value

    def _deep_value(self) -> Any:
        """Decode a deeply nested container in layers of `_MAX_DEPTH` levels.

        Every layer is validated, but each nested layer is replaced with null in its parent.
        """
        layers, depth, segment_start = [[]], 0, self._at
        while match := _BRACKET_OR_QUOTE_PATTERN.search(self._text, self._at):
            self._at = match.end()
            if match[0] == '"':
                _, self._at = json.decoder.scanstring(self._text, self._at)
            elif match[0] in "[{":
                if depth and depth % _MAX_DEPTH == 0:
                    layers[-1] += [self._text[segment_start : match.start()], " null "]
                    layers.append([])
                    segment_start = match.start()
                depth += 1
            elif (depth := depth - 1) % _MAX_DEPTH == 0:
                value = self._json.decode(
                    "".join([*layers.pop(), self._text[segment_start : self._at]])
                )
                segment_start = self._at
                if not depth:
                    return value
        raise json.JSONDecodeError("Unclosed container", self._text, self._at)


def _cast_to_type(value: Any, kind: pa.DataType) -> Any:
    """Recursively cast `value` to the Arrow type `kind`, using null where a cast fails."""
    if isinstance(kind, pa.StructType):
        if not isinstance(value, dict):
            return None
        return {
            field.name: _cast_to_type(value.get(field.name), field.type)
            for field in kind
        }
    if isinstance(kind, pa.ListType):
        if not isinstance(value, list):
            return None
        return [_cast_to_type(item, kind.value_type) for item in value]
    if value is None:
        return None
    if kind == pa.string():
        return (value if isinstance(value, str) else _compact(value)).encode(
            errors="replace"
        )
    if isinstance(value, (dict, list)):
        return None
    if kind == pa.bool_():
        return (
            _BOOLEAN_LITERALS.get(value.strip().lower())
            if isinstance(value, str)
            else bool(value)
        )
    if isinstance(value, str) and not _INTEGER_PATTERN.fullmatch(value):
        return None
    return int(Decimal(value)) if -(2**63) <= Decimal(value) < 2**63 else None


def _compact(value: Any, depth: int = _MAX_DEPTH) -> str:
    """Serialize `value` as compact JSON with sorted keys, nulling containers beyond `depth`."""
    if not isinstance(value, (dict, list)):
        return (
            str(value)
            if isinstance(value, Decimal)
            else json.dumps(value, ensure_ascii=False)
        )
    if not depth:
        return "null"
    if isinstance(value, list):
        return "[" + ",".join(_compact(item, depth - 1) for item in value) + "]"
    members = (
        f"{_compact(key)}:{_compact(value[key], depth - 1)}" for key in sorted(value)
    )
    return "{" + ",".join(members) + "}"
