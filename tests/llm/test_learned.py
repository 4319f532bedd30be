"""Learned operators: secrets by held-out accuracy, neighbours by recall; and the whole pipeline."""

import random
import string
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import neighbours, secrets

# All credentials, card numbers and paths here are made up for the tests.
LETTERS = string.ascii_letters + string.digits


def made_up_finding(rnd):
    """(value, before, after, label) of an invented secret or of a harmless value that looks like one."""
    key = "".join(rnd.choice(LETTERS) for _ in range(rnd.choice((20, 32, 40))))
    hexes = "".join(rnd.choice("0123456789abcdef") for _ in range(40))
    return rnd.choice([
        (key, "the api_key = \"", "\" is used", 1), (hexes, "set token: ", " now", 1),
        (key, "login with password=", "", 1),
        (hexes, "fixed in commit ", " last week", 0), ("docs/sample-report-version-2-data", "see ", ".html", 0),
        ("".join(rnd.choice(string.digits) for _ in range(16)), "card ", " expired", 0),
        ("/static/image-width-1024-default-size", "open ", ".png", 0)])


def test_forest_tells_secrets_from_lookalikes_held_out(spark):
    rnd = random.Random(2)
    schema = "value string, before string, after string, label int"
    known = spark.createDataFrame([made_up_finding(rnd) for _ in range(400)], schema)
    held_out = [made_up_finding(rnd) for _ in range(200)]
    docs = spark.createDataFrame([(i, f"words {b}{v}{a} end") for i, (v, b, a, _) in enumerate(held_out)],
                                 "doc_id long, text string")
    rows = {r.key: r for r in secrets.find_secrets(spark, docs, known).collect()}
    right = sum(rows[i].is_secret == bool(label) for i, (*_, label) in enumerate(held_out))
    assert right >= 0.97 * len(held_out)
    for i, (value, before, *_) in enumerate(held_out):
        assert (rows[i].value, rows[i].start) == (value, len(f"words {before}"))


def test_secrets_are_masked_and_the_rest_stays(spark):
    rnd = random.Random(8)
    keys = ["".join(rnd.choice("0123456789abcdef") for _ in range(40)) for _ in range(30)]
    rows = [(i, f"Text {i}\ntoken = \"{k}\" and card 4000123412341234.", "x") for i, k in enumerate(keys)]
    odd = [(50, None, "x"), (51, "", "x"), (None, f"token = {keys[0]}", "x"), (52, keys[1], "x"),
           (53, "a " * 5000 + f"secret: {keys[2]} {keys[3]}", "x"), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, _parts string")
    done = secrets.redact_secrets(spark, docs)
    assert done.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in done.collect()]
    assert len(texts) == len(rows + odd)
    for i in range(30):
        assert (i, f"Text {i}\ntoken = \"[SECRET]\" and card 4000123412341234.") in texts
    assert {(50, None), (51, ""), (None, "token = [SECRET]")} <= set(texts)
    assert secrets.redact_secrets(spark, docs.limit(0)).count() == 0


def test_assigned_passwords_of_any_form_are_masked(spark):
    # Made-up passwords.
    texts = ['password = "Tr0ub4dor&3" here', "DB_PASSWORD=p4$$.w,rd!, next", "{'pwd': 'two w0rds #1'}",
             'passwd: "a\\"b1c"', 'app.password="n0!se"', "the password is long", 'password = ""', "author: x1y2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    done = {r.doc_id: r.text for r in secrets.redact_secrets(spark, docs).collect()}
    assert [done[i] for i in range(len(texts))] == [
        'password = "[SECRET]" here', "DB_PASSWORD=[SECRET], next", "{'pwd': '[SECRET]'}",
        'passwd: "[SECRET]"', 'app.password="[SECRET]"', *texts[5:]]
    found = secrets.candidates(docs.union(spark.createDataFrame(
        [(20, "pwd=a!b then token: swordfish.")], docs.schema))).collect()
    assert {(r.value, r.start) for r in found if r.key == 20} == {("a!b", 4), ("swordfish", 20)}


def test_keys_without_a_naming_word_are_found(spark):
    # Made-up keys.
    rnd = random.Random(4)
    key = lambda n, of=LETTERS: "".join(rnd.choice(of) for _ in range(n))
    texts = [f'token = "{key(32)}"' for _ in range(60)]
    texts += [f"open /static/image-width-{i + 1000}-size.png" for i in range(60)]
    akia = "AKIA" + key(16, string.ascii_uppercase + string.digits)
    texts += [f'aws_access_key_id = "{akia}"', f"id {akia}", f"see ghp_{key(36)} there",
              f"order {key(30, string.digits)}", *[f'we got "{key(32)}" today' for _ in range(10)],
              *[f"the sample-report-version-{i}-data is new" for i in range(10)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.key: r.is_secret for r in secrets.find_secrets(spark, docs).collect()}
    assert [found[i] for i in range(120, 144)] == [True] * 3 + [False] + [True] * 10 + [False] * 10


def test_forest_judges_named_values_by_what_they_are(spark):
    # Made-up passwords and placeholders.
    texts = ["secret: string", '{"password": "string"}', "open /usr/lib/python3/dist-packages/requests now",
             "pwd: correct-horse-battery", "token = None", 'api_key = "your-api-key-here"', "token = get_token()",
             'password = "Gr33n&Lamp"', f"commit {'0a1b2c3d4e' * 4} fixed it", f'token = "{"0a1b2c3d4e" * 4}"',
             "card 4000123412341234 expired", 'auth: "blue tiger 77"']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    secret = {r.key for r in secrets.find_secrets(spark, docs).filter("is_secret").collect()}
    assert secret == {3, 7, 9, 11}


def test_a_text_full_of_candidates_takes_time_in_proportion(spark):
    value = "0123456789abcdef0123456789abcdef01234567"  # made up
    times = []
    for n in (25_000, 100_000):
        docs = spark.createDataFrame([(1, f"token = {value} " * n)], "doc_id long, text string")
        start = time.monotonic()
        done = secrets.redact_secrets(spark, docs).head().text
        times.append(time.monotonic() - start)
        assert done == "token = [SECRET] " * n
        last = secrets.candidates(docs).orderBy(F.desc("part")).head()
        assert (last.part, last.start) == (n - 1, 49 * n - 41)
    assert times[1] < 8 * times[0] + 5


def nearest_by_hand(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    v = np.array([x for _, x in rows], dtype=np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    return {q: [(int(ids[j]), s) for s, j in sorted(
        ((float(v[j] @ v[n]), j) for j in range(len(ids)) if j != n), key=lambda x: (-round(x[0], 12), ids[x[1]]))[:k]]
        for n, q in enumerate(ids.tolist()) if q in queries}


def test_neighbours_of_a_small_table_are_exact(spark):
    rnd = np.random.default_rng(5)
    rows = [(i, rnd.standard_normal(8).astype(np.float32).tolist()) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(20)]
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [1.0]), (204, [None] * 8),
           (205, [float("inf")] * 8), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(spark, table, F.col("vec_id") % 10 == 0, k=5).collect()
    wanted = nearest_by_hand(rows, {i for i, _ in rows if i % 10 == 0}, 5)
    assert len(found) == 5 * len(wanted)
    for r in found:
        vec_id, score = wanted[r.query_id][r["rank"] - 1]
        assert r.vec_id == vec_id and r.score == pytest.approx(score, abs=1e-9)
    assert neighbours.nearest_neighbours(spark, table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("n_rows, width, spread, leaf_rows", [(6000, 32, 1, 16), (12000, 64, 50, 4)])
def test_neighbours_recall(spark, n_rows, width, spread, leaf_rows):
    rnd = np.random.default_rng(6)
    centres = rnd.standard_normal((40, width))
    rows = [(i, (centres[i % 40] + spread * rnd.standard_normal(width)).astype(np.float32).tolist())
            for i in range(n_rows)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(spark, table, F.col("vec_id") % 100 == 0, k=5,
                                          leaf_rows=leaf_rows).collect()
    wanted = nearest_by_hand(rows, set(range(0, n_rows, 100)), 5)
    hits = sum(r.vec_id in [i for i, _ in wanted[r.query_id]] for r in found)
    assert hits >= 0.9 * 5 * len(wanted)
