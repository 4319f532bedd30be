"""Document operators against brute force, libraries and exact round trips, with odd rows."""

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.llm import (bpe, encoding, line_dedup, packing, quality, records, simhash, substrings,
                           token_counts)
from shelfwise.operators.graph import connected_components

ROWS = "doc_id long, text string, ids string, n_tokens string, _runs string"
SPACE = " \t\n\v\f\r"


def words_of(text):
    for c in SPACE:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: copies, near copies, shared passages, long and empty texts, odd characters."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abdeiklmnorstuäé") for _ in range(rnd.randint(1, 9)))
    some = [word() for _ in range(400)]
    passage = [rnd.choice(some) for _ in range(60)]
    texts = [None, "", " \n\t ", "one", "one two", "same same same same", "x" * 5000, "a\x1cb c\x85d  e"]
    for n in (5, 40, 200, 3000, 15, 90, 90):
        texts.append(" ".join(rnd.choice(some) + rnd.choice(["", "", ",", ".\n"]) for _ in range(n)))
    base = texts[10].split(" ")
    texts += [texts[10], texts[10].upper(), " ".join(base[:-1]), " ".join(base[:50] + ["new"] + base[50:])]
    for n in (3, 30):
        texts.append(" ".join([word() for _ in range(n)] + passage + [word() for _ in range(n)]))
    texts.append(" ".join(passage + passage[:20]))
    lines = [" ".join(rnd.choice(some) for _ in range(6)) for _ in range(12)]
    texts += ["\n".join(lines), "\n".join(["new line", *lines[3:9], "", "end"]), "\n".join(lines[:2]),
              "\n".join(["a", "b", "c", "a", "b", "c", "a"]), "a\n\nb\nc\nlast"]
    rnd.shuffle(texts)
    return [(i * 3 % 101, t, "x", "y", "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, ROWS).repartition(3)


def odd_rows(spark, corpus):
    """The corpus with a row without a key and repeated rows."""
    return spark.createDataFrame([*corpus, (None, "one two", "", "", ""), corpus[0], corpus[0]], ROWS)


def print_by_hand(text):
    words = [w for w in words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, docs, corpus):
    prints = {r[0]: print_by_hand(r[1]) for r in corpus}
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    rows = simhash.near_duplicates(spark, docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        d: (f"{p:016x}", group[d]) for d, p in prints.items()}
    odd = simhash.near_duplicates(spark, odd_rows(spark, corpus)).collect()
    assert len(odd) == len(corpus) + 3
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile_rows", [40, 10_000])
def test_fingerprint_links_connect_all_close_pairs(spark, tile_rows):
    rnd = random.Random(9)
    prints = {rnd.getrandbits(64) for _ in range(150)} | {0, (1 << 64) - 1}
    for p in list(prints):
        for _ in range(rnd.randint(0, 4)):
            p ^= sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 5)))
            prints.add(p)
    prints = sorted(prints)
    close = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 4]
    nodes = spark.range(len(prints)).withColumnRenamed("id", "node")
    table = spark.createDataFrame(
        [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "bits long, node long")
    found = connected_components(spark, nodes, simhash.fingerprint_links(table, 4, tile_rows, tile_rows))
    wanted = connected_components(spark, nodes, spark.createDataFrame(close, "src long, dst long"))
    assert sorted(found.collect()) == sorted(wanted.collect())


def measures_by_hand(text):
    text = text or ""
    words = words_of(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {i + j for i in range(len(words) - 2) for j in range(3) if runs[tuple(words[i:i + 3])] > 1}
    lines = [line for line in text.split("\n") if words_of(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(again))


def test_shouting_is_found_whatever_follows_the_words():
    # Texts made up for the test.
    shouted = lambda text: quality.measure(text)[quality.MEASURES.index("n_shouted_words")]
    assert shouted("BUY NOW!! CHEAP, (REALLY) GOOD. it is OK") == 5
    assert shouted("КУПИ СЕЙЧАС éA ÉTÉ Été 123 !!!") == 3
    assert shouted("") == 0


def test_quality_ledger_and_ablation(spark, docs, corpus):
    book = quality.ledger(docs)
    rows = {r.doc_id: r for r in book.collect()}
    for d, text, *_ in corpus:
        r = rows[d]
        by_hand = measures_by_hand(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand
        assert r.failed_rules & 1 == (by_hand[0] < 50)
        assert r.failed_rules >> 1 & 1 == (2 * by_hand[4] > by_hand[0])
    policy = quality.POLICIES["strict"]
    report = {r.rule: r for r in quality.ablation(book, policy).collect()}
    for name in policy:
        bit = quality.mask((name,))
        assert report[name].n_failed == sum(r.failed_rules & bit != 0 for r in rows.values())
        without = quality.mask(tuple(p for p in policy if p != name))
        assert report[name].n_only == sum(r.failed_rules & bit != 0 and r.failed_rules & without == 0
                                          for r in rows.values())
    assert quality.ledger(docs.limit(0)).count() == 0


def test_encoder_equals_library(vocabularies, corpus):
    from tokenizers import Tokenizer
    extra = ["two  spaces", "tab\t\tend \n", " \n\n x", "x\x1c. y", "I'm <|endoftext|>  it's", "a\xa0b",
             "é ́x"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        with open(f"{vocabularies}/{name}", "rb") as file:
            encoder = encoding.PieceEncoder(file.read(), remembered=50)
        library = Tokenizer.from_file(f"{vocabularies}/{name}")

        @settings(max_examples=150, deadline=None)
        @given(st.lists(st.text(alphabet=st.sampled_from(list("aAé' .,\n\t1!\x1c\x85 ́ß<|")))))
        def same(texts):
            wanted = [library.encode(t, add_special_tokens=False).ids for t in texts]
            assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode([t.encode() for t in texts])] == wanted

        same()
        for text in [t or "" for _, t, *_ in corpus] + extra:
            ids = np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist()
            assert ids == library.encode(text, add_special_tokens=False).ids


def test_packing(spark, docs, corpus, vocabularies):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{vocabularies}/word_bpe_49k.json")
    pieces = packing.document_pieces(spark, docs, f"{vocabularies}/word_bpe_49k.json", capacity=64)
    rows = packing.best_fit_pack(spark, pieces, capacity=64, open_bins=4).collect()
    whole = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == 64 * r.piece == len(whole.get(r.doc_id, b"")) // 4 and r.length == len(r.ids) // 4
        whole[r.doc_id] = whole.get(r.doc_id, b"") + r.ids
    for d, text, *_ in corpus:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(whole[d], "<u4").tolist() == ids
    places = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 64
    assert len(places) <= 1.1 * sum(places.values()) / 64 + 1
    assert packing.best_fit_pack(spark, pieces.limit(0)).count() == 0


def test_fullest_bin_closes_first():
    bins = packing.OpenBins(10, 2, 0)
    assert [bins.put(n) for n in (6, 7, 8, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8)]
    assert bins.still_open() == []


def test_records_round_trip(spark, corpus, vocabularies, out_dir):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{vocabularies}/byte_bpe_50k.json")
    docs = odd_rows(spark, corpus)
    files = records.write_records(spark, docs, f"{vocabularies}/byte_bpe_50k.json", out_dir, end_id=2)
    rows = sorted(records.read_records(files, out_dir).collect(), key=lambda r: r.start)
    start = 0
    given_rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert len(rows) == len(given_rows)
    for r, g in zip(rows, given_rows):
        ids = library.encode(g.text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (g.doc_id, start, ids)
        start += len(ids)
    empty = records.write_records(spark, docs.limit(0), f"{vocabularies}/byte_bpe_50k.json", out_dir, 2)
    assert records.read_records(empty, out_dir).count() == 0


def test_damaged_record_is_refused():
    record = bytearray(records.framed(b"payload"))
    assert records.unframed(bytes(record)) == b"payload"
    record[14] ^= 1
    with pytest.raises(ValueError):
        records.unframed(bytes(record))


def test_token_counts(spark, docs, corpus, vocabularies):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=f"{vocabularies}/piece_bpe_32k.model")
    found = token_counts.token_counts(spark, docs, f"{vocabularies}/piece_bpe_32k.model",
                                      part_chars=100, batch_chars=1000).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {d: len(library.encode(t or "")) for d, t, *_ in corpus}


def test_byte_bpe_equals_library_and_decodes(spark, docs, corpus, vocabularies):
    import tiktoken
    path = f"{vocabularies}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_texts(spark, docs, path)
    rows = bpe.decode_ids(spark, encoded, path).collect()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode()
    assert len(rows) == len(corpus)

    @settings(max_examples=300, deadline=None)
    @given(st.binary(min_size=1, max_size=40) | st.text("abcdeéü", min_size=1, max_size=40).map(str.encode))
    def same(piece):
        assert bpe.merge(piece, ranks) == library._encode_single_piece(piece)

    same()


def lines_by_hand(corpus, window, common_docs=1e9):
    held = Counter(line for _, text, *_ in corpus for line in set((text or "").split("\n")))
    runs, out = set(), {}
    for d, text, *_ in sorted((r for r in corpus), key=lambda r: r[0]):
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if words_of(line)]
        gone = set()
        for i in range(len(full)):
            for size in range(1, min(window, len(full) - i) + 1):
                run = tuple(lines[n] for n in full[i:i + size])
                n_words = sum(len(words_of(line)) for line in run)
                common = size == 1 and n_words >= 3 and held[run[0]] >= common_docs
                if size == window or n_words >= 50 or common:
                    if run in runs:
                        gone |= set(full[i:i + size])
                    runs.add(run)
        out[d] = ("\n".join(line for i, line in enumerate(lines) if i not in gone) if text is not None else None,
                  len(gone))
    return out


@pytest.mark.parametrize("window", [1, 3])
def test_line_dedup(spark, docs, corpus, window):
    done = line_dedup.remove_repeated_lines(spark, docs, window, common_share=2)
    assert done.columns == [*docs.columns, "n_lines_removed"]
    found = {r.doc_id: (r.text, r.n_lines_removed) for r in done.collect()}
    assert found == lines_by_hand(corpus, window)
    assert sum(n for _, n in found.values()) > 0
    assert line_dedup.remove_repeated_lines(spark, odd_rows(spark, corpus)).count() == len(corpus) + 3
    assert line_dedup.remove_repeated_lines(spark, docs.limit(0)).count() == 0


def test_line_dedup_finds_long_passages_of_few_lines_and_boilerplate(spark):
    # Made-up texts.
    long, half, other = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 50), ("b", 30), ("c", 20)))
    notice = "All rights reserved."
    texts = [long, f"{half}\n{other}", f"own\n{long}", f"{half}\n\n{other}\nend", f"{half}\nalone",
             f"{long}\n{other}\nlast", f"{long}\n{other}", f"Yes.\n{notice}\none\n{notice}",
             f"Yes.\n{notice}\ntwo", f"Yes.\nthree\n{notice}", "rare line here", "rare line here"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for common_docs in (3, 4):
        done = line_dedup.remove_repeated_lines(spark, docs, common_share=common_docs / len(rows))
        found = {r.doc_id: (r.text, r.n_lines_removed) for r in done.collect()}
        assert found == lines_by_hand(rows, 3, common_docs)
        assert [found[i][0] for i in (0, 2, 6, 11)] == [long, "own", "", "rare line here"]
        assert found[9][0] == ("Yes.\nthree" if common_docs == 3 else texts[9])


@pytest.mark.parametrize("shard_words", [300, 1_000_000])
def test_substring_dedup(spark, docs, corpus, shard_words, monkeypatch):
    monkeypatch.setattr(substrings.repeated_windows, "__defaults__", (shard_words,))
    first, wanted = {}, {}
    for d, text, *_ in sorted(corpus, key=lambda r: r[0]):
        words = words_of(text)
        gone, own = set(), []
        for i in range(len(words) - 12):
            run = tuple(words[i:i + 13])
            if run in first:
                gone |= set(range(i, i + 13))
            own.append(run)
        first |= dict.fromkeys(own)
        wanted[d] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = substrings.remove_repeated_words(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == wanted
    assert sum(n for _, n, _ in wanted.values()) > 0
    odd = substrings.remove_repeated_words(odd_rows(spark, [*corpus, (corpus[3][0], corpus[9][1], "", "", "")]))
    assert odd.count() == len(corpus) + 4
    assert substrings.remove_repeated_words(docs.limit(0)).count() == 0


def test_fm_index_counts_windows():
    rnd = np.random.default_rng(4)
    text = np.r_[rnd.integers(1, 4, 300), 0]
    index = substrings.FMIndex(text, np.arange(len(text)), 5)
    starts = np.arange(len(text) - 6)
    low, high = index.search(starts)
    for i in starts:
        same = [j for j in starts if (text[i:i + 5] == text[j:j + 5]).all()]
        assert high[i] - low[i] == len(same) and index.first_owners(starts[i:i + 1])[0] == same[0]


def test_split_pattern_is_the_one_described_beside_the_ranks(vocabularies):
    with open(f"{vocabularies}/README.md") as file:
        assert f'PATTERN = r"""{bpe.SPLIT}"""' in file.read()
