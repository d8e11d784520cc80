"""Framed message values: a 5-byte header (magic byte, schema id) before the body."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from orderlake.schemas import HEADER_LENGTH, MAGIC_BYTE


def header_bytes(schema_id: int) -> bytes:
    """The 5 header bytes that announce ``schema_id``."""
    return bytes([MAGIC_BYTE]) + int(schema_id).to_bytes(4, "big", signed=False)


def has_header(value: Column, schema_id: int) -> Column:
    """True when the value starts with the expected header; false for short or null values."""
    expected = F.lit(bytearray(header_bytes(schema_id)))
    return F.coalesce(F.substring(value, 1, HEADER_LENGTH) == expected, F.lit(False))


def body_bytes(value: Column) -> Column:
    """The raw bytes after the header."""
    return F.substring(value, HEADER_LENGTH + 1, 2_147_483_647)


def body_text(value: Column) -> Column:
    """The bytes after the header, read as UTF-8 text."""
    return body_bytes(value).cast("string")


def frame_bytes(body: Column, schema_id: int) -> Column:
    """Header plus a binary body."""
    return F.concat(F.lit(bytearray(header_bytes(schema_id))), body)


def frame(body: Column, schema_id: int) -> Column:
    """Header plus the UTF-8 bytes of ``body``."""
    return F.concat(F.lit(bytearray(header_bytes(schema_id))), F.encode(body, "UTF-8"))


def base64_text(value: Column) -> Column:
    """Standard padded base64 on one line (Spark breaks lines every 76 characters)."""
    return F.translate(F.base64(value), "\r\n", "")
