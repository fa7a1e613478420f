"""Integer encodings of IPv4 addresses and CIDR blocks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BITS = 32
ANY_IPV4_CIDR = "0.0.0.0/0"

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_PREFIX_LENGTH_PATTERN = r"(?:3[0-2]|[12]?\d)"


def ipv4_to_long(address: Column) -> Column:
    """Convert a dotted-decimal IPv4 address to a long, or null if it is malformed."""
    return F.when(address.rlike(rf"\A{_IPV4_PATTERN}\z"), _octets_to_long(address))


def network_block_id(address: Column, prefix_len: Column) -> Column:
    """Return the ID of the CIDR block with `prefix_len` that contains the numeric `address`.

    The ID is a leading 1 bit followed by the prefix bits, so different block sizes never collide.
    """
    return F.call_function(
        "shiftright", address + 2**ADDRESS_BITS, ADDRESS_BITS - prefix_len
    )


def prefix_length(cidr: Column) -> Column:
    return F.substring_index(cidr, "/", -1).try_cast("int")


def cidr_block_id(cidr: Column) -> Column:
    """Return the `network_block_id` of a CIDR such as 10.1.0.0/16, or null if it is malformed.

    Host bits are ignored.
    """
    block_id = network_block_id(
        _octets_to_long(F.substring_index(cidr, "/", 1)), prefix_length(cidr)
    )
    return F.when(
        cidr.rlike(rf"\A{_IPV4_PATTERN}/{_PREFIX_LENGTH_PATTERN}\z"), block_id
    )


def _octets_to_long(address: Column) -> Column:
    value = F.lit(0)
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        value = value * 256 + octet.try_cast("smallint").cast("bigint")
    return value
