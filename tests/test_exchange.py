"""Exchange files: equal to the catalog when read back, and damaged records reported."""

import glob

import oracle
import pytest
from catalog_builder import CatalogBuilder

from shelfwise.plans import exchange


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_match_reference_sql(spark, data_dir, out_dir, folder):
    root = f"{data_dir}/{folder}"
    oracle.assert_same(exchange.catalog_exchange_files(spark, root, out_dir), oracle.duck(root),
                       oracle.sql_text("catalog_exchange_files"))


def test_every_form_of_field_and_problem(spark, out_dir):
    b = CatalogBuilder()
    plain = b.title(title="Über\nalles | 1", author=None)
    for content in ("|afirst|bsecond", "before|xafter", "", "|a|b", "a | b", "|é"):
        b.varfield(plain, "n", content, occ=1)
    long = b.title()
    b.varfield(long, "n", "ä" * 4_997)  # with marks and terminator as long as a field may be
    b.varfield(b.title(), "n", "ä" * 4_997 + "x")
    many = b.title()
    for i in range(11):
        b.varfield(many, "n", "y" * 9_500, occ=i)
    b.varfield(b.title(), "n", "bell\x1d")  # a control character that was put there on purpose
    b.varfield(b.title(title="unit\x1f"), "n", "x")
    b.rows["varfields"] = [(*r[:3], "5" + "00", *r[4:]) for r in b.rows["varfields"]]
    for tag in ("00x", "12", "1234", "ä12", "12\n"):
        b.rows["varfields"].append((b._id(), b.title(), "n", tag, 0, "x"))
    root = b.write(spark)
    found = exchange.catalog_exchange_files(spark, root, out_dir)
    rows = {r.bib_record_id: r for r in found.collect()}
    assert rows[plain].fields == [
        f"001{plain}", "245|aÜber\nalles | 1", "500|afirst|bsecond", "500|abefore|xafter", "500", "500|a|b",
        "500|aa | b", "500|a|é"]
    assert sorted(str(r.problem) for r in rows.values()) == sorted(
        ["None"] * 2 + ["too_long"] * 2 + ["control_character"] * 2 + ["bad_tag"] * 5)


def test_damaged_records_are_reported_and_the_rest_is_read(spark, sf_small, out_dir):
    exchange.catalog_exchange_files(spark, sf_small, out_dir)
    data = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{out_dir}/exchange/records/part-*")))
    records = data.split(b"\x1d")[:-1]
    assert all(int(r[:5]) == len(r) + 1 for r in records)
    # Damage done on purpose: a lost byte, a wrong leader, a missing field end, a wrong place, no record at all.
    bad = [records[0][:-9] + records[0][-8:], b"x" + records[1][1:], records[2].replace(b"\x1e", b" "),
           records[3][:31] + b"99999" + records[3][36:], b"", b"\xff\xfe"]
    with open(f"{out_dir}/mixed.mrc", "wb") as file:
        file.write(b"\x1d".join([*bad, *records[4:]]) + b"\x1d")
    read = exchange.read_exchange_files(spark, f"{out_dir}/mixed.mrc").collect()
    assert [r.is_damaged for r in read] == [True] * len(bad) + [False] * (len(records) - 4)
