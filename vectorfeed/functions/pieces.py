"""Cutting long texts into pieces that a store with a length limit accepts."""

from __future__ import annotations

from collections.abc import Iterator

# Bits of a piece's id that number it inside its text; the others hold the text's own id.
PIECE_BITS = 20
# The longest UTF-8 form of one character.
LONGEST_CHARACTER = 4


def cut(data: bytes, max_length: int) -> Iterator[bytes]:
    """``data`` (UTF-8) in pieces of at most ``max_length`` bytes that join to the whole.

    A piece ends in the last white space that fits (space, tab, line feed or
    carriage return); where there is none, it ends before the first character
    that does not fit.  No piece is empty.
    """
    if max_length < LONGEST_CHARACTER:
        raise ValueError(f"a piece needs at least {LONGEST_CHARACTER} bytes, not {max_length}")
    start = 0
    while len(data) - start > max_length:
        limit = start + max_length
        end = max(data.rfind(space, start, limit) for space in (b" ", b"\t", b"\n", b"\r")) + 1
        if not end:
            end = limit
            while data[end] & 0xC0 == 0x80:
                end -= 1
        yield data[start:end]
        start = end
    if start < len(data):
        yield data[start:]


def piece_id(text_id: int, piece: int) -> int:
    """A 64-bit id for piece ``piece`` (from 1) of a text, the same on every run."""
    if text_id >> 63 - PIECE_BITS not in (0, -1) or piece > 1 << PIECE_BITS:
        raise ValueError(f"piece {piece} of text {text_id} has no 64-bit id")
    return (text_id << PIECE_BITS) + piece - 1
