"""Catalog cleanup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog_cleanup
from shelfwise.sources.catalog import load_catalog


def isbn_check_digit_audit(spark: SparkSession, root: str) -> DataFrame:
    return catalog_cleanup.isbn_check_digit_audit(load_catalog(spark, root))


def bib_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return catalog_cleanup.bib_duplicate_titles(load_catalog(spark, root))


def title_similarity_match(spark: SparkSession, root: str) -> DataFrame:
    return catalog_cleanup.title_similarity_pairs(load_catalog(spark, root))


def title_family_components(spark: SparkSession, root: str) -> DataFrame:
    return catalog_cleanup.title_families(spark, load_catalog(spark, root))
