"""Hand-built catalogs with one situation each, checked against the report rules.

All titles, patrons and holds below are made up for the tests.
"""

import datetime as dt

import pytest

from catalog_builder import CatalogBuilder
from shelfwise.plans import jobs
from shelfwise.plans.reports import ReportBuilder
from shelfwise.sources.catalog import load_catalog

T = dt.datetime


@pytest.fixture(scope="module")
def case(spark):
    b = CatalogBuilder()
    ids = {}
    # Strict limit: a book with 1 copy and 3 holds is at the limit, 4 is over.
    ids["at_limit"] = b.title("a"); b.copy(ids["at_limit"]); b.holds(ids["at_limit"], 3)
    ids["over_limit"] = b.title("a"); b.copy(ids["over_limit"]); b.holds(ids["over_limit"], 4)
    # Blu-ray breaches above 3, not 9.
    ids["bluray"] = b.title("r"); b.copy(ids["bluray"]); b.holds(ids["bluray"], 4)
    # Code 8: limit 6 as a title, 3 as a volume.
    ids["kit"] = b.title("8"); b.copy(ids["kit"]); b.holds(ids["kit"], 4)
    ids["kit_title2"] = b.title("8")
    ids["kit_vol"] = b.volume(ids["kit_title2"], labels=["v.1", "v.1 rev"])
    b.copy(ids["kit_title2"], volume_id=ids["kit_vol"]); b.holds(ids["kit_vol"], 4)
    # Over the limit and aged: system-wide only.
    ids["priority"] = b.title("a"); b.copy(ids["priority"])
    b.holds(ids["priority"], 4, placed=T(2025, 6, 1))
    # Aged with copies, under the limit: ninety-day; outreach and NULL pickup split.
    ids["aged"] = b.title("a"); b.copy(ids["aged"]); b.copy(ids["aged"])
    b.hold(ids["aged"], b.patron(0), placed=T(2025, 9, 1), pickup="os")
    b.hold(ids["aged"], b.patron(0), placed=T(2025, 9, 1), pickup=None)
    b.hold(ids["aged"], b.patron(99), placed=T(2025, 9, 1), pickup="2a")
    # 89.5 days rounds to 90 (aged); one second later is not.
    ids["edge_aged"] = b.title("a"); b.copy(ids["edge_aged"])
    b.hold(ids["edge_aged"], b.patron(0), placed=T(2025, 10, 2, 12))
    ids["edge_young"] = b.title("a"); b.copy(ids["edge_young"])
    b.hold(ids["edge_young"], b.patron(0), placed=T(2025, 10, 2, 12, 0, 1))
    # Delay moves the wanted-from time: placed long ago but delayed.
    ids["delayed"] = b.title("a"); b.copy(ids["delayed"])
    b.hold(ids["delayed"], b.patron(0), placed=T(2025, 9, 1), delay=60)
    # Only on order: no report. A received line removes the whole order.
    ids["on_order"] = b.title("a"); b.holds(ids["on_order"], 2); b.order(ids["on_order"], 2)
    ids["received"] = b.title("a"); b.holds(ids["received"], 2)
    o = b.order(ids["received"], 2)
    b.rows["order_lines"].append((o, ids["received"], "o", 1, "2pa", T(2025, 11, 1), T(2025, 10, 1)))
    b.order(ids["received"], 5, location="multi")
    # No active holds and no supply: no-copies with count 0.
    ids["inactive"] = b.title("g"); b.holds(ids["inactive"], 2, ptype=99)
    # Unmapped material over the limit: claimed by system-wide, printed nowhere.
    ids["unmapped"] = b.title("z"); b.copy(ids["unmapped"]); b.holds(ids["unmapped"], 9)
    # Serial and uncataloged titles never report.
    ids["serial"] = b.title("s"); b.holds(ids["serial"], 3)
    ids["uncataloged"] = b.title("a", cataloged=None); b.holds(ids["uncataloged"], 3)
    # Overdue copy (due 60+ calendar days ago) is not active; in transit copy is.
    ids["overdue"] = b.title("a"); b.copy(ids["overdue"], due=T(2025, 11, 1)); b.holds(ids["overdue"], 1)
    ids["transit"] = b.title("a")
    b.copy(ids["transit"], status="t", updated=T(2025, 12, 31), due=T(2024, 1, 1))
    b.holds(ids["transit"], 1)
    # Flags: NULL flag drops the hold; repeated rows count once.
    ids["flags"] = b.title("a"); b.copy(ids["flags"])
    b.hold(ids["flags"], b.patron(0), frozen=None)
    b.hold(ids["flags"], b.patron(0), ir=True)
    b.hold(ids["flags"], b.patron(0), copies=3)
    # Hold by an unknown patron stays but is not active.
    ids["unknown_patron"] = b.title("a"); b.hold(ids["unknown_patron"], 999_999)
    root = b.write(spark)
    builder = ReportBuilder(load_catalog(spark, root), dt.date(2026, 1, 1))
    waterfall = {r["record_id"]: r["report"] for r in builder.report_waterfall.collect()}
    summary = {r["record_id"]: r for r in builder.demand_summary.collect()}
    return {"ids": ids, "root": root, "b": builder, "wf": waterfall, "ds": summary}


def report_of(case, key):
    return case["wf"].get(case["ids"][key], "absent")


@pytest.mark.parametrize("key, report", [
    ("at_limit", None), ("over_limit", "system_wide"), ("bluray", "system_wide"),
    ("kit", None), ("kit_vol", "system_wide"), ("priority", "system_wide"),
    ("aged", "ninety_day"), ("edge_aged", "ninety_day"), ("edge_young", None),
    ("delayed", None), ("on_order", None), ("received", "no_copies"),
    ("inactive", "no_copies"), ("unmapped", "system_wide"),
    ("serial", "absent"), ("uncataloged", "absent"),
    ("overdue", "no_copies"), ("transit", None),
])
def test_waterfall(case, key, report):
    assert report_of(case, key) == report


def test_counts(case):
    ds, ids = case["ds"], case["ids"]
    assert ds[ids["flags"]]["count_active_holds"] == 1
    assert ds[ids["unknown_patron"]]["count_active_holds"] == 0
    assert ds[ids["on_order"]]["count_copies_on_order"] == 2
    assert ds[ids["received"]]["count_copies_on_order"] == 0
    assert ds[ids["inactive"]]["count_active_holds"] == 0
    assert ids["kit_title2"] not in ds  # a title without holds of its own is no target
    assert ds[ids["kit_vol"]]["count_active_copies"] == 1


def test_system_wide_rows(case):
    rows = case["b"].system_wide_report.collect()
    kit_vol = [r for r in rows if r["vol"] in ("v.1", "v.1 rev")]
    assert sorted(r["vol"] for r in kit_vol) == ["v.1", "v.1 rev"]
    assert all(r["media_type"] != "z" for r in rows)
    assert len(rows) == 5  # over_limit, bluray, priority and two kit volume labels


def test_ninety_day_split(case):
    rows = case["b"].ninety_day_report.collect()
    aged = [r for r in rows if r["count_active_copies"] == 2]
    assert len(aged) == 1
    assert (aged[0]["over_90_os"], aged[0]["over_90_not_os"], aged[0]["count_active_holds"]) == (1, 1, 2)


def test_no_copies_rows(case):
    rows = {r["record_id"]: r for r in case["b"].no_copies_report.collect()}
    inactive = rows[case["ids"]["inactive"]]
    assert inactive["count_active_holds"] == 0 and inactive["mat_type"] == "DVD"
    assert set(rows) == {case["ids"][k] for k in ("received", "inactive", "overdue", "unknown_patron")}


def test_material_with_two_names_fails(spark, case):
    b = CatalogBuilder()
    t = b.title("a"); b.holds(t, 2)
    b.rows["material_types"].append((99, "a", "Books", 9))
    root = b.write(spark)
    with pytest.raises(Exception, match="two names"):
        jobs.no_copies_report_job(spark, root).collect()
    with pytest.raises(Exception, match="two names"):
        jobs.material_type_map_job(spark, root).collect()


def test_first_isbn_ties(spark):
    b = CatalogBuilder()
    t = b.title("a")
    b.varfield(t, "i", "12 (pbk)", occ=1)
    b.varfield(t, "i", "123-4", occ=1)
    b.varfield(t, "i", "99", occ=None)
    u = b.title("a")
    b.varfield(u, "i", "none", occ=0)
    b.varfield(u, "i", "555", occ=0)
    root = b.write(spark)
    got = {r["record_id"]: r["isbn"] for r in jobs.first_isbn_job(spark, root).collect()}
    assert got == {t: "123", u: None}


def test_preferred_call_number_first_copy_only(spark):
    b = CatalogBuilder()
    t = b.title("a")
    b.varfield(t, "c", " |aFIC |bSMITH ")
    b.copy(t, order=2, call_number="second")
    b.copy(t, order=1, call_number=None)
    u = b.title("a")
    b.copy(u, order=None, call_number="")
    root = b.write(spark)
    got = {r["bib_record_id"]: r["call_number"]
           for r in jobs.preferred_call_number_job(spark, root).collect()}
    assert got[t] == "fic smith"
    assert got[u] == ""
