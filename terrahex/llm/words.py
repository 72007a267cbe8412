"""Splits whole Arrow text columns into words and gives every word a 64-bit hash.

The work is done on the column's byte buffer with numpy, a bounded piece at a
time, so no Python object is made for a word.  Equal words have equal hashes;
two different words share one with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split at once; a longer single text is taken whole.
PIECE_BYTES = 1 << 18

#: For each byte value, 1 if it belongs to a word when only ASCII white space parts words.
NOT_SPACE = bytes(b not in (32, *range(9, 14)) for b in range(256))

#: The same when ASCII punctuation and control characters part words too.
ALPHANUMERIC = bytes(b >= 128 or chr(b).isalnum() for b in range(256))


class Words(NamedTuple):
    """Words of the texts from number ``first`` on; ``counts`` has how many each text has.

    ``starts`` and ``ends`` are places in ``data``, the texts' bytes as they were.
    """

    first: int
    counts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def split_words(texts: pa.Array, inside: bytes = NOT_SPACE) -> Iterator[Words]:
    """Yields the words of every text, in order; NULL counts as empty.

    ``inside`` tells which bytes belong to words.  Hashes ignore the case of A-Z.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + PIECE_BYTES, side="right")) - 1)
        # A line break after each text keeps words apart; eight zero bytes let the last word be read in eights.
        piece = "\n".join(texts[i:j].to_pylist()).encode() + b"\n"
        yield _split(i, piece, bounds[i : j + 1] - bounds[i] + np.arange(j - i + 1), inside)
        i = j


def _split(first: int, piece: bytes, bounds: np.ndarray, inside: bytes) -> Words:
    data = np.frombuffer(piece, np.uint8)
    within = np.frombuffer(piece.translate(inside), bool)
    edges = np.flatnonzero(within[1:] != within[:-1]) + 1
    if within[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    padded = piece.lower() + bytes(8)
    eights = np.ndarray(len(piece) + 1, "<u8", padded, strides=(1,))
    length = ends - starts
    hashes = length.astype(np.uint64)
    left, at, which = length, starts, slice(None)
    while len(left):
        cut = np.uint64(8) * (8 - np.minimum(left, 8)).astype(np.uint64)
        hashes[which] = mix(hashes[which] + (eights[at] << cut))
        more = np.flatnonzero(left > 8)
        which = more if isinstance(which, slice) else which[more]
        left, at = left[more] - 8, at[more] + 8
    return Words(first, np.diff(np.searchsorted(starts, bounds)), hashes, starts, ends, data)


def row_starts(counts: np.ndarray) -> np.ndarray:
    """Where each row's values begin in a flat array, with the total at the end."""
    return np.concatenate([[0], np.cumsum(counts)])
