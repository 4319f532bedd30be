"""Token ids of whole texts by the tokenizers library, once per distinct piece."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from shelfwise.llm.frames import slices_by_bytes


def ship(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file of fixed size, read once and sent to the executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


# Letters, digits and signs of ASCII. Apostrophes belong to none, as they may begin a token with the letters after them.
KINDS = np.zeros(256, np.uint8)
for _kind, _characters in enumerate((string.ascii_letters, string.digits, string.punctuation.replace("'", "")), 1):
    KINDS[list(_characters.encode())] = _kind
# Bytes that begin a visible character. White space beyond ASCII starts with one of the four left out.
VISIBLE = np.array([b > ord(" ") and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])


def _cuts(data: np.ndarray) -> np.ndarray:
    """Whether a piece may start at each byte.

    That is at a space or line end before a visible character, and between
    ASCII characters of different kinds. No token of a byte-level or
    white-space-dropping vocabulary spans such a place.
    """
    cuts = np.zeros(len(data), bool)
    cuts[:-1] = ((data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))) & VISIBLE[data[1:]]
    kinds = KINDS[data]
    cuts[1:] |= (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
    return cuts


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of frequent pieces.

    Natural text repeats its words, so most pieces are looked up rather than
    encoded, and each only once for a few neighbouring texts. The memory is
    bounded by ``remembered`` pieces; pieces beyond it are encoded again in
    each call. A text that holds one of the vocabulary's special strings is
    handed to the library whole.
    """

    def __init__(self, definition: bytes, remembered: int = 400_000, batch_bytes: int = 2_000_000,
                 batch: int = 10_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.remembered, self.batch_bytes, self.batch = remembered, batch_bytes, batch

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces."""
        unseen = [p for p in pieces if p not in self.known]
        for at in range(0, len(unseen), self.batch):  # the library's results take far more memory than the ids
            part = unseen[at:at + self.batch]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, (array("I", e.ids).tobytes() for e in encoded)))
        found = [self.known[p] for p in pieces]
        for piece in unseen[max(0, self.remembered - len(self.known) + len(unseen)):]:
            del self.known[piece]
        return found

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        data = b"".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        cuts = np.append(_cuts(np.frombuffer(data, np.uint8)), True)
        for text, start, end in zip(texts, bounds, bounds[1:]):
            if any(s in text for s in self.special):
                cuts[start:end] = False
        cuts[np.maximum(bounds - 1, 0)] = False  # what follows is another text
        cuts[bounds] = True
        starts = np.flatnonzero(cuts)
        pieces = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        ids = pa.array(self._lookup(pieces.dictionary.to_pylist()), pa.binary()).take(pieces.indices)
        _, ends, whole = ids.buffers()  # the ids of all texts in a row
        at = np.frombuffer(ends, np.int32, len(ids) + 1)[np.searchsorted(starts, bounds)].tolist()
        return [whole[a:b].to_pybytes() for a, b in zip(at, at[1:])] if whole else [b""] * len(texts)

    def parts(self, texts: list[bytes]) -> Iterator[tuple[slice, list[bytes]]]:
        """Little-endian unsigned 32-bit ids of each UTF-8 text, for a few neighbouring texts at a time."""
        for part in slices_by_bytes([len(t) for t in texts], self.batch_bytes):
            yield part, self._encode(texts[part])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return [ids for _, part in self.parts(texts) for ids in part]


@lru_cache(maxsize=2)
def piece_encoder(definition: bytes) -> PieceEncoder:
    """One encoder per vocabulary and worker process, kept between tasks."""
    return PieceEncoder(definition)
