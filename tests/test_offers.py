"""Titles offered instead of wanted ones, against counting the patrons of every pair."""

import random
import re
from itertools import permutations

import oracle
import pytest

from shelfwise.plans import offers


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_offers_match_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    oracle.assert_same(offers.alternative_title_offers(spark, root), oracle.duck(root),
                       oracle.sql_text("alternative_title_offers"))


@pytest.mark.parametrize("least", [1, 2, 3, 5])
def test_shared_patrons_equal_brute_force_with_very_active_patrons(spark, least):
    rnd = random.Random(least)
    holders = {t: {0, 1, *rnd.sample(range(2, 60), rnd.randint(0, 9))} for t in range(60)}  # 0 and 1 hold everything
    rows = [(t, p) for t, patrons in holders.items() for p in patrons]
    table = spark.createDataFrame(rows, "title_id long, patron long")
    wanted, offered = table.filter("title_id < 40").select("title_id").distinct(), table.filter("title_id > 20")
    found = offers.shared_patrons(spark, table, wanted, offered, least).collect()
    assert sorted(map(tuple, found)) == [
        (a, b, len(holders[a] & holders[b])) for a, b in sorted(permutations(holders, 2))
        if a < 40 and b > 20 and len(holders[a] & holders[b]) >= least]


def test_most_similar_titles_equal_brute_force(spark):
    rnd = random.Random(7)
    holders = {t: {0, 1, 2, *rnd.sample(range(3, 30), rnd.randint(0, 9))} for t in range(50)}
    table = spark.createDataFrame([(t, p) for t, patrons in holders.items() for p in patrons], "title_id long, patron long")
    titles = table.select("title_id").distinct()
    expected = []
    for a in holders:
        shared = {b: len(holders[a] & holders[b]) for b in holders if b != a}
        similar = {b: round(n / (len(holders[a]) * len(holders[b])) ** 0.5, 6) for b, n in shared.items() if n >= 3}
        best = sorted((b for b in similar if similar[b] >= 0.6), key=lambda b: (-similar[b], b))[:4]
        expected += [(a, b, shared[b]) for b in best]
    found = offers.shared_patrons(spark, table, titles, titles, 3, least_similar=0.6, most=4).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_pairs_of_titles_are_not_shuffled(spark):
    table = spark.createDataFrame([(t, p) for t in range(20) for p in range(4)], "title_id long, patron long")
    titles = table.select("title_id").distinct()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large for it
    try:
        plan = offers.shared_patrons(spark, table, titles, titles)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    dealt = re.findall(r"Exchange .*", plan)
    assert dealt and not [d for d in dealt if re.search(r"\b[ab]#\d", d)]
