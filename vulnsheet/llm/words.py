"""Words of UTF-8 texts and their 64-bit hashes.

Two kinds of words are used. *Plain* words are runs of anything but ASCII white space. *Folded*
words are lower-cased (A-Z only) runs of ASCII letters, digits and non-ASCII characters. Both are
defined on single bytes, so texts are handled as UTF-8 bytes and never decoded.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20
WORD_CHARS = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
_LOWER = bytes(range(256)).lower()
_FOLD = bytes(c if c in WORD_CHARS else 0x20 for c in _LOWER)
_MULTIPLIER = 0x9E3779B97F4A7C15


def plain_words(text: bytes) -> list[bytes]:
    """``bytes.split`` splits on exactly the six ASCII white-space characters."""
    return text.split()


def folded_words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_values(lower: bool) -> np.ndarray:
    """A random-looking odd value for each byte of a plain word, 0 for white space; with
    ``lower``, A-Z have the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
    if lower:
        values = values[np.frombuffer(_LOWER, np.uint8)]
    values[list(b"\t\n\v\f\r ")] = 0
    return values


@cache
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and where each text starts (and the last ends)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), offsets


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the plain words of all texts in order, and the index of each text's first word.

    A word's hash is a polynomial of its bytes. It is summed with the powers of the byte's place in
    the chunk, then moved back by the inverse power of the word's start. Chunks of a megabyte
    bound the memory, however long a text is.
    """
    data, offsets = text_bytes(texts)
    values, inverse = byte_values(lower), pow(_MULTIPLIER, -1, 1 << 64)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at, end, size = int(offsets[0]), int(offsets[-1]), CHUNK
    while at < end:
        stop = min(at + size, end)
        part = values[data[at:stop]]
        word = part != 0
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        first = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        begins[first] = word[first]
        starts = np.flatnonzero(begins)
        if stop < end and len(starts):  # the last word may go on in the next chunk
            if starts[-1] == 0:
                size *= 2
                continue
            stop = at + int(starts[-1])
            part, starts = part[:starts[-1]], starts[:-1]
        if len(starts):
            part *= _powers(_MULTIPLIER, size)[:len(part)]
            hashes.append(mix(np.add.reduceat(part, starts) * _powers(inverse, size)[starts]))
            places.append(starts + at)
        at, size = stop, CHUNK
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every run of ``width`` words inside one text, and where the runs start.

    ``first`` holds the index of each text's first word, and the number of words at its end.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled *= np.uint64(_MULTIPLIER)
        rolled += hashes[k:k + n]
    text_end = np.repeat(first[1:], np.diff(first))[:n]
    starts = np.flatnonzero(np.arange(width, width + n) <= text_end)
    return mix(rolled[starts]), starts
