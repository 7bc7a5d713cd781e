"""Token ids of texts under public vocabularies, for whole columns at once.

Both kinds of vocabulary used here start a new token at every single space between two words. So
texts are cut there, each distinct piece is tokenised once for a batch, and its ids are copied to
all places where it stands.
"""

from __future__ import annotations

import json
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from vulnsheet.llm.words import text_bytes

SLICE_BYTES = 2 << 20
SPACE = 0x20
#: Bytes that begin a character other than white space: printable ASCII, and U+00C0 to U+07FF.
_BEGINS = np.zeros(256, bool)
_BEGINS[0x21:0x7F] = _BEGINS[0xC3:0xE0] = True
#: How a byte-level vocabulary splits a text before it merges bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def binary_array(offsets: np.ndarray, data: np.ndarray | pa.Buffer) -> pa.LargeBinaryArray:
    """The stretches of ``data`` between neighbouring offsets, without a copy of the data."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pieces(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
    """Distinct pieces of the texts, the piece at every place, and the first place of each text
    (and the end of the last)."""
    data, offsets = text_bytes(texts)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    cut = np.flatnonzero((data[1:-1] == SPACE) & (data[:-2] != SPACE) & _BEGINS[data[2:]]) + 1
    cut = cut[~np.isin(cut + 1, offsets)]  # a text's last space stays with its last word
    places = np.union1d(cut, offsets)
    coded = binary_array(places, data).dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices), np.searchsorted(places, offsets)


def sums(values: np.ndarray) -> np.ndarray:
    """Running total, from 0."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.LargeBinaryArray:
    """One value for each count: that many ids as unsigned 32-bit little-endian numbers."""
    return binary_array(sums(counts) * 4, np.ascontiguousarray(ids, "<u4").view(np.uint8))


class ByteLevelVocabulary:
    """A byte-level BPE from a ``tokenizers`` JSON file whose ids are in the order of its merges.

    With ``specials``, special tokens that a text spells out become those tokens; otherwise they are
    plain text. A stretch of white space too long for the quick tokeniser goes through ``tokenizers``.
    """

    def __init__(self, path: str, specials: bool):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        known = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        merged = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: the ids are not in the order of the merges")
        self._quick = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=known, special_tokens=special)
        self._path, self._specials = path, specials
        self._allowed = "all" if specials else set()
        by_id = {i: t for t, i in known.items()} | {i: t.encode() for t, i in special.items()}
        self.token_bytes = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
        self.token_sizes = np.asarray(pc.binary_length(self.token_bytes)).astype(np.int64)

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._quick.encode_to_numpy(text, allowed_special=self._allowed, disallowed_special=())
        except ValueError:
            full = tokenizers.Tokenizer.from_file(self._path)
            full.encode_special_tokens = not self._specials
            return np.array(full.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, parts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Ids of each piece. Pieces that begin with a space are tokenised together."""
        data, offsets = text_bytes(parts)
        spaced = data[offsets[:-1]] == SPACE if len(parts) else np.zeros(0, bool)
        order = np.argsort(~spaced, kind="stable")
        n = int(spaced.sum())
        joined, ends = text_bytes(parts.take(pa.array(order[:n])))
        ids = self._encode(joined[ends[0]:ends[-1]].tobytes().decode())
        counts = np.diff(np.searchsorted(sums(self.token_sizes[ids]), ends - ends[0]))
        alone = [self._encode(p.as_py().decode()) for p in parts.take(pa.array(order[n:]))]
        found = id_lists(np.concatenate([ids, *alone]), np.concatenate([counts, [len(x) for x in alone]]))
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return found.take(pa.array(back))


class PieceVocabulary:
    """A sentencepiece BPE with byte fallback, which itself puts a space before a text."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self._model.id_to_piece(i) for i in range(self._model.vocab_size())]
        single = [self._model.is_byte(i) for i in range(len(names))]
        self.token_bytes = pa.array([bytes([int(n[3:5], 16)]) if b else n.replace("▁", " ").encode() for n, b in zip(names, single, strict=True)], pa.large_binary())
        self.token_sizes = np.asarray(pc.binary_length(self.token_bytes)).astype(np.int64)

    def encode(self, parts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Ids of each piece; all pieces begin with a space."""
        found = self._model.encode([p[1:].decode() for p in parts.to_pylist()], num_threads=1) if len(parts) else []
        return id_lists(np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(x) for x in found], np.int64))


@cache
def vocabulary(path: str, specials: bool = False) -> ByteLevelVocabulary | PieceVocabulary:
    """The vocabulary in a ``.json`` or ``.model`` file, loaded once for each Python process."""
    return ByteLevelVocabulary(path, specials) if path.endswith(".json") else PieceVocabulary(path)


def slices(sizes: np.ndarray, most: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Neighbouring rows in groups of at most ``most`` bytes; a larger row is a group by itself."""
    out, start, total = [], 0, 0
    for k, size in enumerate(sizes.tolist()):
        if k > start and total + size > most:
            out.append((start, k))
            start, total = k, 0
        total += size
    return [*out, (start, len(sizes))] if len(sizes) else out


def rows_of(values: pa.LargeBinaryArray, places: np.ndarray, first: np.ndarray) -> pa.LargeBinaryArray:
    """The values of each text's pieces, joined."""
    taken = values.take(pa.array(places))
    data, offsets = text_bytes(taken)
    return binary_array(offsets[first], data)
