"""Route no-copies rows to the staff department that acts on them.

Two tiers, first match wins: shelving-location prefixes first, then material
code, first item type and call-number keywords. Both tiers compile to one
CASE expression, so routing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import has_keyword, prefix_overlap
from shelfwise.rules import DEFAULT_RULES, MaterialRule, Rules


def _keyword_test(call_number: Column, keyword: str | None) -> Column:
    if keyword is None:
        return F.lit(True)
    negate = keyword.startswith("not ")
    word = keyword[4:] if negate else keyword
    hit = has_keyword(call_number, word)
    # NULL call numbers satisfy neither the test nor its negation.
    return F.coalesce(~hit if negate else hit, F.lit(False))


def _material_test(rule: MaterialRule, mat: Column, itype: Column, call_number: Column) -> Column:
    cond = F.lit(True)
    if rule.material is not None:
        cond = cond & F.coalesce(mat == rule.material, F.lit(False))
    if rule.itype is not None:
        cond = cond & F.coalesce(itype == rule.itype, F.lit(False))
    return cond & _keyword_test(call_number, rule.keyword)


def location_department(prefixes: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """First tier: the first department whose prefixes meet the title's; NULL if none."""
    expr = None
    for dept, codes in rules.location_routes:
        cond = F.coalesce(prefix_overlap(prefixes, codes), F.lit(False))
        expr = F.when(cond, F.lit(dept)) if expr is None else expr.when(cond, F.lit(dept))
    return expr


def department(prefixes: Column, mat: Column, itype: Column, call_number: Column,
               rules: Rules = DEFAULT_RULES) -> Column:
    """Both tiers, falling back to the catch-all department."""
    expr = None
    for dept, codes in rules.location_routes:
        cond = F.coalesce(prefix_overlap(prefixes, codes), F.lit(False))
        expr = F.when(cond, F.lit(dept)) if expr is None else expr.when(cond, F.lit(dept))
    for dept, material_rules in rules.material_routes:
        cond = F.lit(False)
        for rule in material_rules:
            cond = cond | _material_test(rule, mat, itype, call_number)
        expr = expr.when(cond, F.lit(dept))
    return expr.otherwise(F.lit(rules.fallback_department))


def route_department(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``sort_to_sheet`` from abbv_bib_locations, mat_type_code,
    first_item_itype and call_number."""
    return df.withColumn("sort_to_sheet", department(
        F.col("abbv_bib_locations"), F.col("mat_type_code"),
        F.col("first_item_itype"), F.col("call_number"), rules))
