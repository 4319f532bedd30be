"""The catalog in the exchange format of library systems, ISO 2709.

A record is a leader of 24 characters, a directory with tag, length and place
of each field, the fields, and a terminator. Spark's text files with that
terminator as line separator are such files: no record is split between two,
and large ones are read in parallel on any file system. All lengths and places
count bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.publish import publish_root
from shelfwise.sources.catalog import Catalog, load_catalog

RECORD_END, FIELD_END, SUBFIELD = "\x1d", "\x1e", "\x1f"
MOST_FIELD_BYTES, MOST_RECORD_BYTES = 9_999, 99_999
BLANKS = "  "  # both indicators of a field


def _field(tag: Column, data: Column) -> Column:
    return F.struct(tag.alias("tag"), F.concat(data, F.lit(FIELD_END)).alias("data"))


def _subfields(content: Column) -> Column:
    """Text with marks such as |a as subfields; text before the first mark is a subfield a."""
    marked = F.regexp_replace(content, r"\|([A-Za-z0-9])", SUBFIELD + "$1")
    bare = (F.length(marked) > 0) & ~F.startswith(marked, F.lit(SUBFIELD))
    return F.concat(F.lit(BLANKS), F.when(bare, F.lit(f"{SUBFIELD}a")).otherwise(""), marked)


def exchange_records(cat: Catalog) -> DataFrame:
    """(bib_record_id, problem, record): each title as a record without its terminator, or why it can't be one."""
    entry = F.struct(F.col("marc_tag"), F.col("occ_num").isNull().alias("last"), "occ_num", "id", "field_content")
    given = (cat.varfields.join(cat.bib_records.select("record_id"), "record_id", "left_semi")
             .groupBy("record_id").agg(F.sort_array(F.collect_list(entry)).alias("given")))
    none = F.array().cast(given.schema["given"].dataType)
    titles = (cat.bib_records.select("record_id", "best_author", "best_title").join(given, "record_id", "left")
              .withColumn("given", F.coalesce("given", none)))
    whole = lambda text: F.concat(F.lit(f"{BLANKS}{SUBFIELD}a"), text)
    own = F.array(_field(F.lit("001"), F.col("record_id").cast("string")),
                  F.when(F.col("best_author").isNotNull(), _field(F.lit("100"), whole(F.col("best_author")))),
                  _field(F.lit("245"), whole(F.coalesce("best_title", F.lit("")))))
    fields = F.concat(F.filter(own, lambda f: f.isNotNull()), F.transform(
        "given", lambda g: _field(g.marc_tag, _subfields(g.field_content))))
    texts = F.concat(F.array("best_author", "best_title"), F.transform("given", lambda g: g.field_content))
    start = F.struct(F.lit("").alias("entries"), F.lit(0).alias("size"))
    listed = F.aggregate("fields", start, lambda done, f: F.struct(
        F.concat(done.entries, f.tag, F.lpad(F.octet_length(f.data).cast("string"), 4, "0"),
                 F.lpad(done["size"].cast("string"), 5, "0")).alias("entries"),
        (done["size"] + F.octet_length(f.data)).alias("size")))
    base = 24 + F.length("listed.entries") + 1
    total = base + F.col("listed.size") + 1
    problem = (F.when(F.exists("given", lambda g: ~g.marc_tag.rlike("^(?!00)[A-Za-z0-9]{3}$(?!\\n)")), "bad_tag")
               .when(F.exists(texts, lambda t: F.coalesce(t.rlike("[\\x1d-\\x1f]"), F.lit(False))), "control_character")
               .when(F.exists("fields", lambda f: F.octet_length(f.data) > MOST_FIELD_BYTES)
                     | (total > MOST_RECORD_BYTES), "too_long"))
    leader = F.concat(F.lpad(total.cast("string"), 5, "0"), F.lit("nam a22"), F.lpad(base.cast("string"), 5, "0"),
                      F.lit("   4500"))
    record = F.concat(leader, F.col("listed.entries"), F.lit(FIELD_END),
                      F.array_join(F.transform("fields", lambda f: f.data), ""))
    return (titles.withColumn("fields", fields).withColumn("listed", listed)
            .select(F.col("record_id").alias("bib_record_id"), problem.alias("problem"), record.alias("record"))
            .withColumn("record", F.when(F.col("problem").isNull(), F.col("record"))))


def read_exchange_files(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, is_damaged, record_bytes, fields) of each record in the files of a folder.

    A field reads as its tag and subfields, such as 245|aTitle. A record whose
    leader, directory or terminators don't fit is reported as damaged, with its
    size and no fields; the records after it are read on.
    """
    raw = spark.read.text(folder, lineSep=RECORD_END).select(F.col("value").cast("binary").alias("raw"))

    def part(at: Column | int, size: Column | int) -> Column:
        at, size = (x if isinstance(x, Column) else F.lit(x) for x in (at, size))
        return F.substring("raw", at + 1, size)

    def number(at: Column | int, size: int) -> Column:
        text = part(at, size).cast("string")
        return F.when(text.rlike(f"^[0-9]{{{size}}}$"), text.cast("int"))

    rows = raw.select("raw", (F.octet_length("raw") + 1).alias("record_bytes"), number(0, 5).alias("told"),
                      number(12, 5).alias("base"))
    entries = F.floor((F.col("base") - 25) / 12).cast("int")
    sound = ((F.col("told") == F.col("record_bytes")) & (F.col("base") > 36) & ((F.col("base") - 25) % 12 == 0)
             & (F.col("base") < F.col("told")))
    places = F.when(sound, F.transform(F.sequence(F.lit(0), entries - 1), lambda i: F.struct(
        part(24 + i * 12, 3).cast("string").alias("tag"), number(27 + i * 12, 4).alias("size"),
        (F.col("base") + number(31 + i * 12, 5)).alias("at"))))
    fields = F.transform("places", lambda p: F.struct(p.tag.alias("tag"), part(p.at, p["size"]).alias("data")))
    ends = F.forall("fields", lambda f: F.coalesce(
        F.substring(f.data, F.octet_length(f.data), F.lit(1)) == F.lit(FIELD_END).cast("binary"), F.lit(False)))
    filled = F.aggregate("fields", F.lit(0), lambda n, f: n + F.octet_length(f.data))
    whole = F.coalesce(sound & ends & (filled == F.col("told") - F.col("base") - 1)
                       & (F.col("fields")[0].tag == "001"), F.lit(False))
    is_number = lambda f: F.startswith(f.tag, F.lit("00"))
    text = lambda f: F.regexp_replace(f.data.cast("string"), FIELD_END, "")
    said = F.transform("fields", lambda f: F.concat(f.tag, F.when(is_number(f), text(f)).otherwise(
        F.translate(F.substring(text(f), F.lit(3), F.length(text(f))), SUBFIELD, "|"))))
    return (rows.withColumn("places", places).withColumn("fields", fields).withColumn("whole", whole)
            .withColumn("said", F.when(F.col("whole"), said))
            .select(F.expr("try_cast(substring(said[0], 4) AS bigint)").alias("record_id"),
                    (~F.col("whole")).alias("is_damaged"), "record_bytes", F.col("said").alias("fields")))


def catalog_exchange_files(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Export all titles, read the files back, and say per title what was written or why it wasn't."""
    folder = f"{publish_root(spark, out_root)}/exchange"
    titles = exchange_records(load_catalog(spark, root))
    titles.filter("problem IS NULL").select("record").write.mode("overwrite").text(
        f"{folder}/records", lineSep=RECORD_END)
    titles.filter("problem IS NOT NULL").select("bib_record_id", "problem").write.mode("overwrite").parquet(
        f"{folder}/not_exported")
    back = read_exchange_files(spark, f"{folder}/records").select(
        F.col("record_id").alias("bib_record_id"), F.when(F.col("is_damaged"), "damaged").alias("problem"),
        "record_bytes", "fields")
    return back.unionByName(spark.read.schema("bib_record_id long, problem string").parquet(f"{folder}/not_exported"),
                            allowMissingColumns=True)
