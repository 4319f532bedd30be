"""Title search and queries over time: reference SQL on small and odd tables, and stored summaries."""

import datetime as dt

import duckdb
import oracle
import pytest

from shelfwise.plans import overview, search

QUERIES = {
    "report_totals": overview.report_totals,
    "title_turnover": overview.title_turnover,
    "title_search": search.title_search,
}


def test_a_stored_index_answers_later_searches(spark, sf_small, out_dir):
    index = search.build_title_index(spark, sf_small, f"{out_dir}/index")
    first = search.title_search(spark, "/no/catalog", ["Keeper, lantern!"], index=index).collect()
    again = search.title_search(spark, "/no/catalog", ["lantern keeper", ""], k=3, index=index).collect()
    assert [r.bib_record_id for r in sorted(first, key=lambda r: r.match_rank)][:3] == [
        r.bib_record_id for r in sorted(again, key=lambda r: r.match_rank)]
    plan = search.title_search(spark, "", ["lantern"], index=index)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,lantern)]" in plan or "In(word, [lantern])" in plan
