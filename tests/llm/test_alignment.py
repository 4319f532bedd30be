"""Alignment of two tokenizers against a count of all overlapping token pairs."""

import hashlib
import os
import random
from collections import Counter
from glob import glob

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm import alignment
from shelfwise.session import checkpoint_root


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def by_hand(texts, files):
    """Whole texts by both libraries; every pair of tokens compared."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    alphabet = alignment.byte_level_alphabet()
    found, counts = [], Counter()
    for text in texts:
        spans = [[], []]
        if text:
            for i in first.encode(" " + text, add_special_tokens=False).ids:
                spans[0].append((i, bytes(alphabet[c] for c in first.id_to_token(i))))
            for i in second.encode(text):
                piece = second.id_to_piece(i)
                spans[1].append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i)
                                 else piece.replace("▁", " ").encode()))
            if any(b"".join(b for _, b in side) != (" " + text).encode() for side in spans):
                spans = [[], []]
        placed = []
        for side in spans:
            at, rows = 0, []
            for i, b in side:
                rows.append((i, at, at + len(b)))
                at += len(b)
            placed.append(rows)
        pairs = [(a, b) for a, s, e in placed[0] for b, u, v in placed[1] if s < v and u < e]
        common = sorted({e for _, _, e in placed[0]} & {e for _, _, e in placed[1]})
        groups = [[",".join(str(i) for i, s, _ in side if start <= s < end) for side in placed]
                  for start, end in zip([0, *common], common)]
        said = ";".join("|".join(g) for g in groups)
        counts.update(pairs)
        found.append((len(placed[0]), len(placed[1]), len(groups), pairs,
                      hashlib.sha256(said.encode()).hexdigest() if groups else ""))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(a, b, g, len(p), sum(counts[x] == highest[x[1]] for x in p), sum(counts[x] for x in p), sha)
            for a, b, g, p, sha in found]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(12)
    some = ["the", "tokenizer", "überraschend,", "don't", "<s>", "<|endoftext|>", "x1234567", "naïve", "日本語",
            "(see", "e.g.", "“quoted”", "🙂🙃", "antidisestablishmentarianism", "a b", "--", "ﬁn"]
    made = [" ".join(rnd.choice(some) for _ in range(n)) for n in (1, 5, 60, 400)]
    made += ["".join(rnd.choice([*some, " ", "  ", "\n", "\t", " \n"]) for _ in range(80)) for _ in range(12)]
    made += [None, "", " ", "   ", " leading", "trailing ", "a▁b and more", "nul\x00 byte", "z" * 3000,
             made[2], made[2]]
    return made


@pytest.mark.parametrize("block_bytes", [200, 16_000_000])
def test_alignment_equals_brute_force(spark, files, texts, block_bytes):
    docs = spark.createDataFrame([(i if i else None, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, block string, pairs string").repartition(3)
    found = alignment.align_tokenizers(spark, docs, *files, block_bytes=block_bytes).collect()
    assert len(found) == len(texts)
    assert {r.doc_id or 0: tuple(r)[1:] for r in found} == dict(enumerate(by_hand(texts, files)))


def test_empty_tables_and_texts(spark, files):
    docs = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    assert [tuple(r) for r in alignment.align_tokenizers(spark, docs, *files).collect()] == [
        (1, 0, 0, 0, 0, 0, 0, "")] * 2
    assert alignment.align_tokenizers(spark, docs.limit(0), *files).count() == 0


def test_few_large_rows_are_written_at_a_time(spark, files):
    """However many blocks a task makes, writer and reader hold only a few of them at once."""
    rows = spark.range(60).selectExpr("id AS doc_id", "concat('some words ', id) AS text").coalesce(1)
    pattern = f"{checkpoint_root(spark)}/aligned/*/*.parquet"
    before = set(glob(pattern))
    assert alignment.align_tokenizers(spark, rows, *files, block_bytes=1).count() == 60
    footers = [pq.read_metadata(f) for f in set(glob(pattern)) - before]
    groups = [m.row_group(i).num_rows for m in footers for i in range(m.num_row_groups)]
    assert sum(groups) == 60 and max(groups) <= 4
