"""Decode points from well-known binary (WKB) using only built-in Spark functions.

A point is 21 bytes: a byte-order flag, a four-byte geometry type (1), then longitude and latitude
as IEEE 754 doubles. Spark has no accessor for them, so each double is reconstructed exactly from
its bits, which keeps the scan inside whole-stage code generation.
"""

LON_OFFSET = 6
LAT_OFFSET = 14

_FRACTION_BITS = 52
_EXPONENT_MASK = 0x7FF
_EXPONENT_BIAS = 1023


def is_little_endian_point(geometry: str) -> str:
    """Return true for a little-endian point, false for a big-endian point, otherwise null."""
    return (
        f"CASE WHEN length({geometry}) = 21 THEN CASE substring({geometry}, 1, 5) "
        "WHEN X'0101000000' THEN true WHEN X'0000000001' THEN false END END"
    )


def big_endian_long(geometry: str, offset: int) -> str:
    """Read eight bytes at the one-based ``offset`` as a signed big-endian integer."""
    return f"CAST(conv(hex(substring({geometry}, {offset}, 8)), 16, -10) AS BIGINT)"


def reverse_bytes(bits: str) -> str:
    """Reverse the byte order of a 64-bit integer."""
    shifted_bytes = (
        f"shiftleft(shiftright({bits}, {shift}) & 255, {56 - shift})"
        for shift in range(0, 64, 8)
    )
    return f"({' | '.join(shifted_bytes)})"


def is_nan_bits(bits: str) -> str:
    """Check whether a 64-bit pattern encodes NaN."""
    return f"(({bits} & {2**63 - 1}L) > {_EXPONENT_MASK << _FRACTION_BITS}L)"


def double_from_bits(bits: str) -> str:
    """Decode a 64-bit pattern as an IEEE 754 double. Exact for all values except NaN."""
    exponent = f"(shiftright({bits}, {_FRACTION_BITS}) & {_EXPONENT_MASK})"
    implicit_bit = 1 << _FRACTION_BITS
    significand = (
        f"(({bits} & {implicit_bit - 1}L) + IF({exponent} = 0, 0, {implicit_bit}L))"
    )
    scale = f"pow(2, greatest({exponent}, 1) - {_EXPONENT_BIAS + _FRACTION_BITS})"
    return f"(IF({bits} < 0, -1D, 1D) * {significand} * {scale})"
