"""Department routing truth table."""

import pytest

from shelfwise.operators.routing import route_department

CASES = [
    ("2m,1p", "a", 0, "x", "pop"),          # rule order beats location order
    ("2m", "l", 20, "x", "mag"),            # location beats material
    (None, "l", 20, "x", "out"),
    ("zz", "a", 0, "NonFiction", "pop"),    # 'NonFiction' contains 'fiction'
    ("zz", "a", 0, "641.5", "irf"),
    ("zz", "a", 0, None, "other"),          # NULL call number meets neither test
    ("zz", "g", 100, "x", "pop"),           # the DVD rule of tee is shadowed
    ("zz", "i", 72, "x", "tee"),
    ("zz", "m", None, "Easy", "clc"),
    ("zz", "m", 0, "Easy", "irf"),          # */0 without fiction precedes m with easy
    ("zz", "m", None, "x", "pop"),
    ("zz", "m", None, None, "other"),
    ("zz", "a", 46, "x", "gen"),
    ("3h", "z", 9, None, "irf"),
    ("2t", None, None, None, "tee"),
    ("1c,zz", None, None, None, "clc"),
    ("3e", None, None, None, "gen"),
    ("zz", "q", 93, "x", "out"),
    ("zz", "5", 1, "x", "pop"),
    ("zz", "c", 157, "x", "irf"),
    ("zz", "x", 2, "x", "clc"),
    ("zz", "j", 78, "x", "clc"),
    ("", "z", 99, "x", "other"),
]


@pytest.fixture(scope="module")
def routed(spark):
    df = spark.createDataFrame(
        [(i,) + c[:4] for i, c in enumerate(CASES)],
        "i int, abbv_bib_locations string, mat_type_code string, first_item_itype int, call_number string")
    return {r["i"]: r["sort_to_sheet"] for r in route_department(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_route(routed, i):
    assert routed[i] == CASES[i][4], CASES[i]
