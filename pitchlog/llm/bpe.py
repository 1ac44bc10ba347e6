"""Byte-level BPE ids of whole texts, with a bounded memory of what was encoded before."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

MEMORY = 600_000
#: The split of byte-level BPE: contractions, then words, numbers and marks with the space before them.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space beside a space; such a space may not start a word, so the text is encoded in one piece.
OTHER_SPACES = "\t\n\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
ENTANGLED = ["  ", *(" " + c for c in OTHER_SPACES), *(c + " " for c in OTHER_SPACES)]
#: Bytes of text whose parts are looked up together.
BATCH_BYTES = 1 << 24
#: Parts that are tokenized in one text, and parts that are remembered as Arrow arrays.
PARTS_AT_ONCE, TABLE_PARTS = 1000, 2_000_000


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte: itself if it prints, else the next one from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + k for k, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()
SPACE = chr(BYTE_LETTERS[32])


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Pieces(dict):
    """Ids of single pieces, worked out when first asked for."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenize = tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        letters = piece.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS)
        ids = self[piece] = array("I", [t.id for t in self.tokenize(letters)]).tobytes()
        return ids


class _Parts(dict):
    """Ids of a text's parts, each with the space before it."""

    def __init__(self, pieces: _Pieces) -> None:
        self.pieces = pieces

    def __missing__(self, part: str) -> bytes:
        if part.isascii() and (part.isalpha() or part.isdigit()):
            # One piece, whose letters stand for themselves; it need not be remembered twice.
            ids = array("I", [t.id for t in self.pieces.tokenize(SPACE + part)]).tobytes()
        else:
            ids = b"".join([self.pieces[p] for p in PIECES.findall(" " + part)])
        self[part] = ids
        return ids


class _PartTable:
    """Parts and their ids as Arrow arrays, which hold many more in the same memory than Python objects do."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.clear()

    def clear(self) -> None:
        # The empty part, a space at the end of a text, cannot be tokenized among others.
        space = self.tokenizer.encode(" ", add_special_tokens=False).ids
        self.parts, self.known = pa.array([""]), pa.array([space], pa.list_(pa.uint32()))

    def _tokenize(self, parts: pa.Array) -> pa.ListArray:
        """Ids of parts that are neither empty nor start with white space: each starts at the token with its space."""
        bounds = pa.array(np.append(np.arange(0, len(parts), PARTS_AT_ONCE), len(parts)), pa.int32())
        lines = pc.binary_join(pa.ListArray.from_arrays(bounds, parts), " ").to_pylist()
        encoded = self.tokenizer.encode_batch_fast([" " + line for line in lines], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in encoded])
        return pa.ListArray.from_arrays(pa.array(np.append(np.flatnonzero(self.opens[ids]), len(ids)), pa.int32()), pa.array(ids))

    def ids(self, distinct: pa.Array, codes: np.ndarray) -> pa.ListArray:
        """The ids of each part, given as its place among the distinct ones."""
        if len(self.parts) > TABLE_PARTS:
            self.clear()
        found = pc.index_in(distinct, value_set=self.parts)
        new, places = distinct.filter(found.is_null()), found.fill_null(-1).to_numpy().copy()
        if len(new):
            places[places < 0] = np.arange(len(self.parts), len(self.parts) + len(new))
            self.parts = pa.concat_arrays([self.parts, new])
            self.known = pa.concat_arrays([self.known, self._tokenize(new)])
        return self.known.take(pa.array(places[codes]))


class TextEncoder:
    """Gives a text's ids as little-endian unsigned 32-bit integers.

    Byte-level BPE never merges across the space before a word, so the ids of a
    text are those of its space-separated parts. The tokenizer encodes every
    part once; beyond ``memory`` parts the memory starts anew.
    """

    def __init__(self, path: str, memory: int = MEMORY) -> None:
        self.memory = memory
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.whole = ENTANGLED + [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole_ascii = [s for s in self.whole if s.isascii()]
        self.whole_pattern = "|".join([f" [ {OTHER_SPACES}]", f"[{OTHER_SPACES}] ", *map(regex.escape, self.whole[len(ENTANGLED) :])])
        self.pieces = _Pieces(self.tokenizer)
        self.parts = _Parts(self.pieces)
        self._table = _PartTable(self.tokenizer)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if any(s in text for s in (self.whole_ascii if text.isascii() else self.whole)):
            return self._whole(text)
        for memory in (self.parts, self.pieces):
            if len(memory) > self.memory:
                memory.clear()
        first, *rest = text.split(" ")
        ids = b"".join(map(self.parts.__getitem__, rest))
        return self._whole(first) + ids if first else ids

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """As ``encode`` for each text, null being empty, but parts are looked up and tokenized for many texts at once."""
        texts = texts.fill_null("")
        ends, start = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), 0
        while start < len(texts):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + BATCH_BYTES, "right")))
            yield from self._encode_together(texts.slice(start, stop - start))
            start = stop

    def _encode_together(self, texts: pa.Array) -> Iterator[bytes]:
        whole = pc.match_substring_regex(texts, self.whole_pattern)
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        # A text's first part has no space before it; a text encoded in one piece has no others.
        firsts = pc.if_else(whole, texts, pc.list_element(split, 0)).to_pylist()
        rest = pc.list_slice(split, 1)
        parts = rest.flatten().dictionary_encode()
        ids = self._table.ids(parts.dictionary, parts.indices.to_numpy())
        bounds = ids.offsets.to_numpy()[rest.offsets.to_numpy()].tolist()
        stream = ids.values.to_numpy()
        for first, begin, end in zip(firsts, bounds, bounds[1:]):
            yield (self._whole(first) if first else b"") + stream[begin:end].tobytes()


@lru_cache(maxsize=1)
def encoder(path: str, memory: int = MEMORY) -> TextEncoder:
    """One encoder per Python worker, kept from task to task."""
    return TextEncoder(path, memory)
