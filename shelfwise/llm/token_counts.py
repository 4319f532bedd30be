"""Token counts of whole texts by a sentencepiece model."""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField

from shelfwise.llm.encoding import ship
from shelfwise.llm.frames import add_columns, slices_by_bytes, texts


class Counter:
    """Lengths of texts in tokens.

    A space between two ASCII letters or digits is a safe place to split if no
    token of the vocabulary goes on after a space and the model puts a space
    before each text; both are checked on the model. If they don't hold, texts
    stay whole.
    """

    BREAK = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        mark = "▁"
        inner = any(mark in self.model.id_to_piece(i).lstrip(mark)
                    for i in range(self.model.get_piece_size()))
        ids = self.model.encode
        self.splits = not inner and ids("a b") == ids("a") + ids("b")

    def parts(self, text: str, most: int) -> list[str]:
        """The text split at safe places into parts of about ``most`` characters."""
        out, start = [], 0
        while self.splits and len(text) - start > most and (m := self.BREAK.search(text, start + most)):
            out.append(text[start:m.start()])
            start = m.end()
        return [*out, text[start:]]

    def count(self, whole: list[str], part_chars: int, batch_chars: int) -> list[int]:
        owner, parts = [], []
        for i, text in enumerate(whole):
            for part in self.parts(text, part_chars):
                owner.append(i)
                parts.append(part)
        totals = [0] * len(whole)
        for run in slices_by_bytes([len(p) for p in parts], batch_chars):
            for i, ids in zip(owner[run], self.model.encode(parts[run], num_threads=1)):
                totals[i] += len(ids)
        return totals


@lru_cache(maxsize=2)
def counter(model: bytes) -> Counter:
    """One counter per model and worker process, kept between tasks."""
    return Counter(model)


def token_counts(spark: SparkSession, docs: DataFrame, model: str, text: str = "text",
                 part_chars: int = 50_000, batch_chars: int = 500_000) -> DataFrame:
    """``docs`` with n_tokens, each whole text's length in tokens of a sentencepiece model.

    Only lengths leave the tasks. The library gets batches of about
    ``batch_chars`` characters, whatever the number of rows, and texts beyond
    ``part_chars`` in parts that give the same tokens. A NULL or empty text
    has no tokens. A column named n_tokens is replaced.
    """
    proto = ship(spark, model)
    return add_columns(
        docs, lambda batch: {"n_tokens": pa.array(
            counter(proto.value).count(texts(batch, text), part_chars, batch_chars), pa.int64())},
        [StructField("n_tokens", LongType())])
