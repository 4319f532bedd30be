"""Fixed phrases against a count of every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, _, l, r = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                 for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    some = ["the", "Of", "reading", "room", "New", "york", "ÜBER", "über", "a\x1cb", "x y", "🙂", "|", "'s"]
    fixed = ["new York public library", "on the other hand", "of the of the of"]
    texts = []
    for _ in range(300):
        parts = [rnd.choice(some + fixed) + rnd.choice([" "] * 8 + [", ", ".", "\t", "  ", "\n", "\r\n", "; "])
                 for _ in range(rnd.randint(0, 40))]
        texts.append((rnd.choice(["en", "en", "de", None, "und", ""]), "".join(parts)))
    return texts + [("en", None), ("en", ""), ("fr", " \t .\n"), ("de", "la " * 20_000), texts[0], texts[0],
                    ("en", "z" * 100_000)]


@pytest.mark.parametrize("least, top, slice_bytes", [(5, 40, 500), (30, 2000, 8_000_000), (1, 7, 8_000_000)])
def test_phrases_equal_brute_force(spark, rows, least, top, slice_bytes):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "lang string, text string, word string, n string")
    found = phrases.fixed_phrases(spark, docs.repartition(3), least=least, top=top, slice_bytes=slice_bytes)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == by_hand(rows, least, top)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.fixed_phrases(spark, docs).count() == 0
