"""Cutting text into the pieces that byte-level BPE encodes separately.

Words repeat, so encoders remember what they made of a chunk: a chunk starts at a space that
touches something other than white space, where no piece ever crosses.
"""

import re
from collections.abc import Iterator

import regex

#: Contractions, then letters, digits or other signs with the space before them, then white space.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_SPACE_AMID_SPACES = re.compile(r"\s (?!\S)")
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")

#: Remembered chunks; beyond this the memory starts anew, so a worker's memory stays bounded.
MAX_REMEMBERED = 1_000_000
#: Characters of documents that are encoded together.
_CHARS_AT_ONCE = 1_000_000


def split_chunks(text: str) -> list[str]:
    """A text's chunks, all but the first without their leading space."""
    return _SPACE_BEFORE_WORD.split(text) if _SPACE_AMID_SPACES.search(text) else text.split(" ")


def columns_in_rows(batches: Iterator, *names: str) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names), strict=True)


def in_groups(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows that end with a text, in groups of about a million characters."""
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += len(row[-1])
        if size >= _CHARS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group
