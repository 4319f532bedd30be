"""Title and volume display details: call numbers, ISBN, item type, labels.

Each "first X of a record" is a min over a sort-key struct, computed with a
grouped aggregate. Unlike a window, the aggregate combines map-side, so a
record with very many fields never lands in one task as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import (descending_text_key, first_digit_run,
                                      record_label, strip_subfields)
from shelfwise.rules import DEFAULT_RULES, Rules
from shelfwise.sources.catalog import Catalog


def nulls_last_key(c: Column) -> list[Column]:
    """Sort-key parts that order ``c`` ascending with NULLs last."""
    return [c.isNull(), c]


def first_by(df: DataFrame, key: str, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Per ``key``, the ``values`` of the row that is smallest by ``order``."""
    parts = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    parts += [v.alias(n) for n, v in values.items()]
    best = F.min(F.struct(*parts)).alias("_best")
    return (df.groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{n}").alias(n) for n in values]))


def varfields_of_type(cat: Catalog, code: str) -> DataFrame:
    return cat.varfields.filter(F.col("varfield_type_code") == code)


def bib_call_number(cat: Catalog) -> DataFrame:
    """Per record, its first 'c' field, cleaned of subfield marks."""
    fields = varfields_of_type(cat, "c")
    return first_by(fields, "record_id",
                    nulls_last_key(F.col("occ_num")) + [F.col("id")],
                    {"call_number": strip_subfields(F.col("field_content"))})


def first_copies(cat: Catalog) -> DataFrame:
    """Per title, the normalised call number and item type of its first copy."""
    return _first_copies(cat)


def _first_copies(cat: Catalog) -> DataFrame:
    copies = cat.item_records.filter(F.col("bib_record_id").isNotNull())
    return first_by(copies, "bib_record_id",
                    nulls_last_key(F.col("items_display_order")) + [F.col("record_id")],
                    {"call_number_norm": F.col("call_number_norm"),
                     "first_item_itype": F.col("itype_code_num")})


def first_item_type(cat: Catalog) -> DataFrame:
    """Per title, the item type of its first copy, whatever its status."""
    return _first_copies(cat).select("bib_record_id", "first_item_itype")


def preferred_call_number(cat: Catalog) -> DataFrame:
    """Per title: the first copy's normalised call number, else the title's
    own call number in lower case. Only the first copy is tried and an empty
    string does not fall back."""
    return first_copy_details(cat).select("bib_record_id", "call_number")


def first_copy_details(cat: Catalog, own_call_numbers: DataFrame | None = None) -> DataFrame:
    """Per title: its first copy's item type and the preferred call number.

    ``own_call_numbers`` (record_id, call_number) may pass in the titles'
    cleaned call numbers when they were already picked in another pass.
    """
    bibs = cat.bib_records.select(F.col("record_id").alias("bib_record_id"))
    own = (own_call_numbers if own_call_numbers is not None else bib_call_number(cat))
    own = own.select(F.col("record_id").alias("bib_record_id"),
                     F.col("call_number").alias("_own"))
    return (bibs.join(_first_copies(cat), "bib_record_id", "left")
            .join(own, "bib_record_id", "left")
            .select("bib_record_id", "first_item_itype",
                    F.coalesce(F.col("call_number_norm"), F.lower("_own")).alias("call_number")))


def first_volume_statement(cat: Catalog) -> DataFrame:
    """Per volume record, the raw text of its first 'v' field."""
    volumes = (cat.record_metadata.filter(F.col("record_type_code") == "j")
               .select(F.col("id").alias("record_id")))
    fields = varfields_of_type(cat, "v").join(volumes, "record_id", "left_semi")
    return first_by(fields, "record_id",
                    nulls_last_key(F.col("occ_num")) + [F.col("id")],
                    {"volume_statement": F.col("field_content")})


def first_isbn(cat: Catalog) -> DataFrame:
    """Per record, the digits of its first 'i' field.

    Ties on the field order go to the greatest digit string as text, a NULL
    digit string first, then to the smallest field id.
    """
    fields = varfields_of_type(cat, "i").withColumn(
        "digits", first_digit_run(F.col("field_content")))
    digits = F.col("digits")
    return first_by(fields, "record_id",
                    nulls_last_key(F.col("occ_num"))
                    + [digits.isNotNull(), descending_text_key(digits), F.col("id")],
                    {"isbn": digits})


def held_record_ids(cat: Catalog) -> DataFrame:
    """Distinct ids of records with at least one hold row (deduplicated
    map-side, so a popular record contributes one row per partition)."""
    return cat.hold_requests.select("record_id").distinct()


def all_volume_labels(cat: Catalog) -> DataFrame:
    """Every 'v' field of each volume record: one row per label."""
    volumes = (cat.record_metadata.filter(F.col("record_type_code") == "j")
               .select(F.col("id").alias("record_id")))
    return (varfields_of_type(cat, "v")
            .join(volumes, "record_id", "left_semi")
            .select("record_id", F.col("id").alias("varfield_id"),
                    F.col("field_content").alias("vol")))


def volume_labels(cat: Catalog) -> DataFrame:
    """Every 'v' field of each volume that has at least one hold."""
    return all_volume_labels(cat).join(held_record_ids(cat), "record_id", "left_semi")


def varfield_firsts(cat: Catalog) -> DataFrame:
    """Per record, in one pass over the fields: the cleaned first call number
    ('c'), the raw first volume statement ('v') and the digits of the first
    ISBN ('i'), with the same orderings as the single-type picks.

    One grouped aggregate replaces three scans of the field table, whose
    content column also holds long notes.
    """
    fields = (cat.varfields.filter(F.col("varfield_type_code").isin("c", "v", "i"))
              .withColumn("digits", first_digit_run(F.col("field_content"))))
    t, occ, vid = F.col("varfield_type_code"), F.col("occ_num"), F.col("id")
    digits = F.col("digits")

    def pick(code: str, keys: list[Column], value: Column) -> Column:
        parts = [k.alias(f"_k{i}") for i, k in enumerate(keys)] + [value.alias("v")]
        return F.min(F.when(t == code, F.struct(*parts))).getField("v")

    by_occ = nulls_last_key(occ)
    return fields.groupBy("record_id").agg(
        pick("c", by_occ + [vid], strip_subfields(F.col("field_content"))).alias("call_number"),
        pick("v", by_occ + [vid], F.col("field_content")).alias("volume_statement"),
        pick("i", by_occ + [digits.isNotNull(), descending_text_key(digits), vid], digits)
        .alias("isbn"))


def bib_location_list(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per title, its non-'multi' locations in stored order, comma-joined,
    and their two-character prefixes; NULL when none remain."""
    kept = F.filter(F.col("location_codes"), lambda c: c != F.lit(rules.multi_location))
    prefixes = F.transform(kept, lambda c: F.substring(c, 1, 2))
    return cat.bib_records.select(
        F.col("record_id").alias("bib_record_id"),
        F.when(F.size(kept) > 0, F.array_join(kept, ",")).alias("bib_locations"),
        F.when(F.size(kept) > 0, F.array_join(prefixes, ",")).alias("abbv_bib_locations"))


def material_type_map(cat: Catalog) -> DataFrame:
    """Material code to display name; a code with two names fails any use of the map."""
    names = (cat.material_types.filter(F.col("code").isNotNull())
             .groupBy("code")
             .agg(F.min("name").alias("_lo"), F.max("name").alias("_hi"),
                  F.count_distinct("name").alias("_names")))
    clash = F.raise_error(F.concat(F.lit("material code has two names: "), F.col("code")))
    # In a filter the check runs whatever columns are read.
    return (names.filter(F.when(F.col("_names") > 1, clash.cast("boolean")).otherwise(F.lit(True)))
            .select("code", F.col("_lo").alias("name")))


def material_type_pairs(cat: Catalog) -> DataFrame:
    """Distinct (code, name) pairs, keeping both rows of a doubly named code."""
    return (cat.material_types.filter(F.col("code").isNotNull())
            .select("code", "name").distinct())


def title_labels(cat: Catalog) -> DataFrame:
    """Per title record id, its staff label such as b1000123a."""
    return (cat.record_metadata
            .select(F.col("id").alias("title_id"),
                    record_label(F.lit("b"), F.col("record_num")).alias("bib_num")))
