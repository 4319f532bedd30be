"""The tokenizer library gets few pieces at a time, as its results are large."""

import os
from types import SimpleNamespace

from shelfwise.llm.encoding import PieceEncoder


def test_pieces_are_encoded_a_few_at_a_time():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", "rb") as file:
        definition = file.read()
    texts = [b" ".join(b"word%d" % i for i in range(100)), b"other words"]
    expected = PieceEncoder(definition).encode(texts)
    few, sizes = PieceEncoder(definition, batch=7), []
    library = few.tokenizer

    def encode(pieces, **options):
        sizes.append(len(pieces))
        return library.encode_batch_fast(pieces, **options)

    few.tokenizer = SimpleNamespace(encode_batch_fast=encode)
    assert few.encode(texts) == expected
    assert max(sizes) <= 7
