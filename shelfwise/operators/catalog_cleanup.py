"""Catalog cleanup: ISBN check digits, duplicate and near-duplicate titles,
and families of editions linked by shared ISBNs or volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import first_digit_run, word_set
from shelfwise.operators.graph import connected_components
from shelfwise.sources.catalog import Catalog


def _digit(c: Column) -> Column:
    return F.when(c == "X", F.lit(10)).otherwise(c.cast("int"))


def isbn_candidate(content: Column) -> Column:
    """Leading ISBN characters of a field: subfield marks removed, trimmed,
    hyphens dropped, upper-cased; NULL when nothing remains."""
    cleaned = F.trim(F.regexp_replace(content, r"\|[A-Za-z]", ""))
    lead = F.regexp_extract(cleaned, r"^([0-9Xx-]*)", 1)
    return F.nullif(F.upper(F.regexp_replace(lead, "-", "")), F.lit(""))


def isbn_status(candidate: Column) -> Column:
    """isbn10_ok / isbn10_bad / isbn13_ok / isbn13_bad / malformed."""
    def weighted(n: int, weight) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(n - 1)), F.lit(0),
                           lambda acc, i: acc + weight(i) * _digit(F.substring(candidate, i + 1, 1)))
    sum10 = weighted(10, lambda i: F.lit(10) - i)
    sum13 = weighted(13, lambda i: F.when(i % 2 == 0, F.lit(1)).otherwise(F.lit(3)))
    is10 = candidate.rlike(r"^[0-9]{9}[0-9X]$")
    is13 = candidate.rlike(r"^[0-9]{13}$")
    return (F.when(is10 & (sum10 % 11 == 0), F.lit("isbn10_ok"))
            .when(is10, F.lit("isbn10_bad"))
            .when(is13 & (sum13 % 10 == 0), F.lit("isbn13_ok"))
            .when(is13, F.lit("isbn13_bad"))
            .otherwise(F.lit("malformed")))


def isbn_check_digit_audit(cat: Catalog) -> DataFrame:
    fields = cat.varfields.filter(F.col("varfield_type_code") == "i")
    cand = isbn_candidate(F.col("field_content"))
    return fields.select(F.col("id").alias("varfield_id"), "record_id",
                         cand.alias("candidate"), isbn_status(cand).alias("status"))


def normalised_key(text: Column) -> Column:
    """Trimmed, white-space collapsed, lower-cased text."""
    return F.lower(F.regexp_replace(F.trim(text), r"\s+", " "))


def bib_duplicate_titles(cat: Catalog) -> DataFrame:
    """Groups of two or more titles with the same normalised title and author.

    The id list of a group is the output itself, so it is as long as the group.
    """
    keyed = cat.bib_records.filter(F.col("best_author_norm").isNotNull()).select(
        "record_id", normalised_key(F.col("best_title_norm")).alias("title_norm"),
        normalised_key(F.col("best_author_norm")).alias("author_norm"))
    return (keyed.groupBy("title_norm", "author_norm")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.array_sort(F.collect_list("record_id")).alias("bib_record_ids"))
            .filter(F.col("titles") >= 2))


def _one_word_apart(sets: DataFrame, num: int, den: int) -> DataFrame:
    """(set_a, set_b, similarity): similar sets that are equal once each, or the larger one, loses a word.

    Both are found by the words that are left, so only true pairs are joined, and each once.
    """
    n = F.size("words")
    less = (sets.filter(n > 1).select("set_id", "bcode2", n.alias("n"), "words", F.explode("words").alias("word"))
            .select("set_id", "bcode2", "n", F.array_remove("words", F.col("word")).alias("words")))
    a, b = (less.filter((F.col("n") - 1) * den >= (F.col("n") + 1) * num).withColumnRenamed("set_id", name)
            for name in ("set_a", "set_b"))
    swapped = a.join(b.drop("n"), ["bcode2", "words"]).filter("set_a < set_b").select(
        "set_a", "set_b", ((F.col("n") - 1) / (F.col("n") + 1)).alias("similarity"))
    added = (sets.withColumnRenamed("set_id", "set_a")
             .join(less.filter((F.col("n") - 1) * den >= F.col("n") * num).withColumnRenamed("set_id", "set_b"),
                   ["bcode2", "words"])
             .select("set_a", "set_b", ((F.col("n") - 1) / F.col("n")).alias("similarity")))
    return swapped.unionByName(added)


def _share_rare_words(sets: DataFrame, num: int, den: int, longest: Column) -> DataFrame:
    """(set_a, set_b, similarity): similar sets of which one has more words than ``longest``.

    Two different sets that are similar enough share at least two words among
    the first |s| - ceil(t*|s|) + 2 of each, words being ranked by frequency,
    rarest first. Candidates are therefore joined on pairs of such words, which
    far fewer titles share than any single word; each is then verified.
    """
    # Shorter sets can't be similar to any of these.
    sets = sets.filter(F.size("words") * den > longest * num)
    tokens = sets.select("set_id", "bcode2", F.explode("words").alias("word"))
    freq = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ranked = (tokens.join(freq, "word").groupBy("set_id", "bcode2")
              .agg(F.array_sort(F.collect_list(F.struct("df", "word"))).alias("ordered")))
    n = F.size("ordered")
    # Integer form of ceil(t * n) with t = num / den.
    keep = n - F.floor((n * num + den - 1) / den) + 2
    first = ranked.select("set_id", "bcode2", n.alias("n"),
                          F.slice("ordered.word", 1, keep.cast("int")).alias("rare"))
    keys = (first.select("set_id", "bcode2", "n", "rare", F.posexplode("rare").alias("i", "word"))
            .select("set_id", "bcode2", "n", "word",
                    F.explode(F.slice("rare", F.col("i") + 2, F.size("rare"))).alias("other"))
            .select("set_id", "bcode2", "n", F.least("word", "other").alias("w1"),
                    F.greatest("word", "other").alias("w2")))
    a, b = keys.filter(F.col("n") > longest).alias("a"), keys.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("bcode2", "w1", "w2")]
    # The longer set is a; of two equally long ones, that with the smaller id.
    after = (F.col("b.n") < F.col("a.n")) | ((F.col("b.n") == F.col("a.n")) & (F.col("a.set_id") < F.col("b.set_id")))
    size_ok = F.col("b.n") * den >= F.col("a.n") * num
    cands = (a.join(b, same[0] & same[1] & same[2] & after & size_ok)
             .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b")).distinct())
    wa = sets.select(F.col("set_id").alias("set_a"), F.col("words").alias("wa"))
    wb = sets.select(F.col("set_id").alias("set_b"), F.col("words").alias("wb"))
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size(F.array_union("wa", "wb"))
    return (cands.join(wa, "set_a").join(wb, "set_b")
            .withColumn("_i", inter).withColumn("_u", union)
            .filter(F.col("_i") * den >= F.col("_u") * num)
            .select("set_a", "set_b", (F.col("_i") / F.col("_u")).alias("similarity")))


def title_similarity_pairs(cat: Catalog, threshold_num: int = 4, threshold_den: int = 5) -> DataFrame:
    """Pairs of titles of the same material whose word sets have Jaccard
    similarity >= threshold_num / threshold_den, found exactly.

    Titles with the same words are compared once and expanded at the end. Sets
    so short that a similar one lacks at most one of their words are found by
    the words that are left without it. That stays cheap where many titles are
    made of few words. Pairs with a longer set are found by their rare words.
    The threshold must be 2/3 or more, so that different similar sets share two
    words, and less than 1.
    """
    titles = (cat.bib_records.filter(F.col("bcode2").isNotNull())
              .select("record_id", "bcode2", F.array_sort(word_set(F.col("best_title_norm"))).alias("words"))
              .filter(F.size("words") > 0))
    sets = titles.groupBy("bcode2", "words").agg(F.min("record_id").alias("set_id"))
    # The most words of which a similar set can't lack two.
    longest = (2 * threshold_den - 1) // (threshold_den - threshold_num)
    similar = (_one_word_apart(sets.filter(F.size("words") <= longest), threshold_num, threshold_den)
               .unionByName(_share_rare_words(sets, threshold_num, threshold_den, F.lit(longest))))
    # Titles of one set are similar to each other with similarity 1.
    equal = sets.select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"),
                        F.lit(1.0).alias("similarity"))
    of_set = titles.join(sets, ["bcode2", "words"]).select("set_id", "record_id")
    in_a = of_set.select(F.col("set_id").alias("set_a"), F.col("record_id").alias("x"))
    in_b = of_set.select(F.col("set_id").alias("set_b"), F.col("record_id").alias("y"))
    return (similar.unionByName(equal).join(in_a, "set_a").join(in_b, "set_b")
            .filter((F.col("set_a") != F.col("set_b")) | (F.col("x") < F.col("y")))
            .select(F.least("x", "y").alias("bib_a"), F.greatest("x", "y").alias("bib_b"), "similarity"))


def family_edges(cat: Catalog, min_isbn_digits: int = 10) -> DataFrame:
    """Edges between titles that share ISBN digits or a volume, as stars.

    Each group of titles sharing a key is linked to its smallest member
    (found with a grouped min), never as all pairs, so the edge count is
    linear in the group sizes.
    """
    titles = cat.bib_records.select(F.col("record_id").alias("node"))
    digits = first_digit_run(F.col("field_content"))
    isbn = (cat.varfields.filter(F.col("varfield_type_code") == "i")
            .select(F.col("record_id").alias("node"), digits.alias("key"))
            .filter(F.length("key") >= min_isbn_digits)
            .join(titles, "node", "left_semi")
            .select(F.concat(F.lit("i:"), F.col("key")).alias("key"), "node"))
    vols = (cat.volume_links.select(
                F.concat(F.lit("v:"), F.col("volume_record_id").cast("string")).alias("key"),
                F.col("bib_record_id").alias("node"))
            .join(titles, "node", "left_semi"))
    members = isbn.unionByName(vols).distinct()
    hubs = members.groupBy("key").agg(F.min("node").alias("hub"))
    return (members.join(hubs, "key")
            .filter(F.col("node") != F.col("hub"))
            .select(F.col("node").alias("src"), F.col("hub").alias("dst"))
            .distinct())


def title_families(spark: SparkSession, cat: Catalog) -> DataFrame:
    nodes = cat.bib_records.select(F.col("record_id").alias("node")).distinct()
    comps = connected_components(spark, nodes, family_edges(cat))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("bib_record_id"), F.col("component").alias("family_id"),
                    "family_size"))
