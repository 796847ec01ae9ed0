"""Words of a text as bytes, quickly."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

#: Keeps digits, letters and non-ASCII characters, A-Z as a-z; all else becomes a blank.
TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

#: The same words in a text whose case is kept.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def one_by_one(column: pa.Array) -> Iterator:
    """Values of a column; only the current one is in memory as a Python object."""
    return (value.as_py() for value in column)


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text in order; none for null."""
    return (text or b"").translate(TO_WORDS).split()
