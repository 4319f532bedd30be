"""Builds small catalogs of hand-written rows for edge-case tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from shelfwise.sources.schemas import SOURCE_SCHEMAS

T = dt.datetime

DEFAULT_MATERIALS = [(1, "a", "Book", 1), (2, "g", "DVD", 2), (3, "r", "Blu-ray Disc", 3),
                     (4, "8", "Book Club Kit", 4), (5, "i", "Audiobook on CD", 5),
                     (6, "m", "Mixed Media", 6), (7, "l", "Large Print", 7)]


class CatalogBuilder:
    """Collects rows per source table and writes them as a catalog folder."""

    def __init__(self):
        self.rows = {name: [] for name in SOURCE_SCHEMAS}
        self.rows["material_types"] = list(DEFAULT_MATERIALS)
        self._next = 1000

    def _id(self) -> int:
        self._next += 1
        return self._next

    def title(self, bcode2="a", cataloged=T(2020, 1, 1), num=None, title="Some Title",
              locations=None, year=2000, author="Author, A"):
        rid = self._id()
        self.rows["record_metadata"].append(
            (rid, "b", num or rid, T(2019, 1, 1), T(2020, 1, 1), None))
        self.rows["bib_records"].append(
            (rid, bcode2, cataloged, year, title, title.lower(), author,
             author.lower() if author else None, locations))
        return rid

    def volume(self, title_id, labels=()):
        rid = self._id()
        self.rows["record_metadata"].append((rid, "j", rid, T(2019, 1, 1), T(2020, 1, 1), None))
        self.rows["volume_links"].append((self._id(), title_id, rid))
        for k, label in enumerate(labels):
            self.varfield(rid, "v", label, occ=k)
        return rid

    def varfield(self, record_id, code, content, occ=0):
        vid = self._id()
        self.rows["varfields"].append((vid, record_id, code, "000", occ, content))
        return vid

    def copy(self, title_id, volume_id=None, status="-", updated=T(2025, 12, 20), due=None,
             itype=0, order=1, call_number=None):
        rid = self._id()
        self.rows["record_metadata"].append((rid, "i", rid, T(2019, 1, 1), updated, None))
        self.rows["item_records"].append(
            (rid, title_id, volume_id, order, status, itype, "1pa", call_number, f"B{rid}"))
        if due is not None:
            self.rows["checkouts"].append((self._id(), rid, 1, T(2025, 11, 1), due, 0))
        return rid

    def patron(self, ptype=0, expires=T(2030, 1, 1), blocked=None):
        rid = self._id()
        self.rows["patron_records"].append(
            (rid, ptype, "main", expires, blocked, 0, T(2025, 1, 1), T(2010, 1, 1)))
        return rid

    def hold(self, record_id, patron_id, placed=T(2025, 12, 1), delay=0, pickup="1p",
             ir=False, ill=False, frozen=False, copies=1):
        hid = self._id()
        for _ in range(copies):
            self.rows["hold_requests"].append(
                (hid, record_id, patron_id, placed, delay, pickup, ir, ill, frozen, None, None))
        return hid

    def holds(self, record_id, n, ptype=0, **kw):
        return [self.hold(record_id, self.patron(ptype), **kw) for _ in range(n)]

    def order(self, title_id, copies, status="o", location="1pa", received=None):
        oid = self._id()
        self.rows["order_lines"].append(
            (oid, title_id, status, copies, location, received, T(2025, 10, 1)))
        return oid

    def write(self, spark) -> str:
        from decimal import Decimal
        root = tempfile.mkdtemp(prefix="shelfwise-catalog-")
        for name, schema in SOURCE_SCHEMAS.items():
            rows = self.rows[name]
            if name == "patron_records":
                rows = [r[:5] + (Decimal(r[5]),) + r[6:] for r in rows]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
        return root
