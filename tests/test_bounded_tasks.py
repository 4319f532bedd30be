"""Tasks don't grow with the files or parts of the hold table."""

from shelfwise.plans import history, quality
from shelfwise.rules import DEFAULT_AS_OF
from shelfwise.sources.catalog import load_catalog


def _steps(df) -> list[str]:
    return [line.lstrip(" :+-") for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines()]


def _dealt_first(df) -> bool:
    """Whether rows are dealt by id right below the step that keeps one row per id."""
    steps = _steps(df)
    at = next(i for i, step in enumerate(steps) if step.startswith("Aggregate [id#"))
    return steps[at + 1].startswith("RepartitionByExpression [id#")


def test_holds_are_dealt_by_id_before_one_of_each_is_kept(spark, sf_small):
    cat = load_catalog(spark, sf_small)
    assert _dealt_first(quality.validate_holds(cat, DEFAULT_AS_OF))
    assert _dealt_first(history.upsert_holds(cat.hold_requests.limit(0), cat.hold_requests))
