"""Byte-level BPE encoding of whole texts inside tasks.

Ids are those of the ``tokenizers`` library with its defaults: the string of a special token in a text is
that token.  Its byte-level split never joins what lies on
both sides of a space that follows a non-space, so a text can be encoded in such pieces, and
each distinct piece only once per worker: running text repeats most of its words.  Many texts at
once are split and put together by Arrow, so that a piece is looked up once for all of them.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Distinct pieces remembered by a worker (about 200 bytes each).
CACHED_PIECES = 450_000
#: Distinct parts of pieces, without a space in front, remembered by a worker.
CACHED_PARTS = 100_000
#: Bytes of text that are encoded at once, about; they take some five times as much memory.
AT_ONCE = 4 << 20

_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
#: Characters whose classes are the same for Python's patterns and the library's.
_PLAIN = re.compile("[\t\n\r\x20-\x7eÀ-ɏ‐-‧]*")
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_SPLIT = re.compile(r"(?<=\S) ")
#: Arrow's pattern for texts that cannot be cut at every space.
_NOT_AT_EVERY_SPACE = r"[\pZ\x09-\x0d\x1c-\x1f\x{85}] |^ "


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file, to be sent to the tasks."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


def byte_symbols() -> dict[int, str]:
    """Byte-level BPE writes printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Pieces(dict):
    """Ids of pieces that follow a space, as little-endian bytes; encodes what it lacks.  Starts anew when it is full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids
        return ids


class Encoder:
    """Encodes texts to ids of the narrowest unsigned type that holds the vocabulary."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spec = json.loads(content)
        split = spec.get("pre_tokenizer") or {}
        self.by_parts = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not spec.get("normalizer") and spec["model"]["type"] == "BPE")
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.model, self.symbols = self.tokenizer.model, byte_symbols()
        self.pack = {n: struct.Struct(f"<{n}{self.dtype.char}").pack for n in range(1, 9)}
        self.parts: dict[str, bytes] = {}
        self.pieces = _Pieces(self._encode_after_space)

    def _bytes(self, ids: list[int]) -> bytes:
        pack = self.pack.get(len(ids))
        return pack(*ids) if pack else np.array(ids, dtype=self.dtype).tobytes()

    def _encode_symbols(self, symbols: str) -> bytes:
        return self._bytes([t.id for t in self.model.tokenize(symbols)])

    def _encode_part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= CACHED_PARTS:
                self.parts.clear()
            ids = self.parts[part] = self._encode_symbols(self._symbols(part))
        return ids

    def _symbols(self, part: str) -> str:
        return part.encode("utf-8").decode("latin-1").translate(self.symbols)

    def _encode_after_space(self, piece: str) -> bytes:
        if piece.isalpha():
            if piece.isascii():
                return self._encode_symbols(self.symbols[32] + piece)  # letters stand for themselves
            if _PLAIN.fullmatch(piece):
                return self._encode_symbols(self._symbols(" " + piece))
        return self._encode_piece(" " + piece)

    def _encode_piece(self, piece: str) -> bytes:
        if not _PLAIN.fullmatch(piece):
            return self._bytes(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        parts = _PARTS.findall(piece)
        if len(parts) == 1:
            return self._encode_symbols(self._symbols(piece))
        # a part with a space in front is a piece itself
        return b"".join([self.pieces[p[1:]] if p[0] == " " and len(p) > 1 else self._encode_part(p) for p in parts])

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian bytes; none for a null or empty text."""
        if not text:
            return b""
        if not self.by_parts or any(s in text for s in self.special):
            return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = _SPLIT.split(text) if _SPACE_AFTER_SPACE.search(text) or text[0] == " " else text.split(" ")
        return self._encode_piece(first) + b"".join(map(self.pieces.__getitem__, rest))

    def _encode_word(self, word: str) -> bytes:
        """Ids of a piece that follows a space; marks behind a word are a part of their own."""
        letters = word.rstrip(string.punctuation)
        if len(letters) < len(word) and letters.isalpha() and (letters.isascii() or _PLAIN.fullmatch(letters)):
            return self.pieces[letters] + self._encode_part(word[len(letters):])
        return self.pieces[word]

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """What ``encode`` gives for each of the texts."""
        if not self.by_parts:
            yield from (self.encode(t.as_py()) for t in texts)
            return
        texts = pc.fill_null(texts, "")
        starts = np.unique(np.cumsum(pc.binary_length(texts), dtype=np.int64) // AT_ONCE, return_index=True)[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield from self._encode_together(texts[start:end]).to_pylist()

    def _encode_together(self, texts: pa.Array) -> pa.Array:
        alone = pc.match_substring_regex(texts, _NOT_AT_EVERY_SPACE)
        for token in self.special:
            alone = pc.or_(alone, pc.match_substring(texts, token))
        split = pc.split_pattern(pc.if_else(alone, "", texts), " ")
        pieces = split.values.dictionary_encode()
        different, places, firsts = pieces.dictionary.to_pylist(), pieces.indices.to_numpy().copy(), split.offsets.to_numpy()[:-1]
        ids = [self.pieces[p] if p.isalpha() else self._encode_word(p) for p in different]
        # no space is in front of a text's first piece, which has ids of its own; a text encoded alone is one piece
        ids += [self.encode(text.as_py()) if whole else self._encode_piece(different[first]) for text, whole, first in zip(texts, alone.to_pylist(), places[firsts])]
        places[firsts] = np.arange(len(different), len(ids))
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, pa.array(ids, pa.large_binary()).take(pa.array(places))), pa.scalar(b"", pa.large_binary()))


_ENCODERS: dict[int, Encoder] = {}


def encoder(content: str) -> Encoder:
    """The worker's encoder for this tokenizer file; later tasks of the worker reuse it."""
    key = hash(content)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(content)
    return _ENCODERS[key]


def release_encoders() -> None:
    """Frees what the worker's encoders remember, once its tasks encode no more."""
    _ENCODERS.clear()
