"""Similar titles: exact on titles made of few words, without comparing titles that only share some of them."""

import random

import duckdb
import oracle
from catalog_builder import CatalogBuilder
from pyspark.sql import functions as F

from shelfwise.operators import catalog_cleanup
from shelfwise.plans import cleanup

WORDS = [f"w{i}" for i in range(16)]


def test_pairs_of_short_and_long_titles(spark):
    rng, b = random.Random(5), CatalogBuilder()
    for _ in range(250):  # made-up titles
        words = rng.sample(WORDS, rng.randint(1, 15))
        b.title(title=" ".join(words), bcode2=rng.choice("ag"))
        if len(words) > 3:
            b.title(title=" ".join(words[rng.randint(1, 2):] + rng.sample(WORDS, rng.randint(0, 1))))
    root = b.write(spark)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bib_records AS SELECT * FROM read_parquet('{root}/bib_records.parquet/*.parquet')")
    n = oracle.assert_same(cleanup.title_similarity_match(spark, root), con,
                           oracle.sql_text("title_similarity_match"))
    assert n > 100


def test_short_titles_are_joined_by_what_is_left_of_them(spark):
    sets = spark.createDataFrame([(1, list("abcd")), (2, list("abcde")), (3, list("abcf")), (4, list("abcdefghi")),
                                  (5, list("abcdefghj"))], "set_id long, words array<string>")
    found = catalog_cleanup._one_word_apart(sets.withColumn("bcode2", F.lit("a")), 4, 5).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 0.8), (4, 5, 0.8)]
