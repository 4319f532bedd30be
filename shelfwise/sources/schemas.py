"""Declared schemas of the catalog's source tables.

Times are timestamps without zone in library local time; ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HOLD_REQUESTS = _schema(
    ("id", L), ("record_id", L), ("patron_record_id", L), ("placed_gmt", TS),
    ("delay_days", I), ("pickup_location_code", S), ("is_ir", B), ("is_ill", B),
    ("is_frozen", B), ("expires_gmt", TS), ("note", S))

HOLD_HISTORY = _schema(
    ("id", L), ("record_id", L), ("patron_record_id", L), ("placed_gmt", TS),
    ("delay_days", I), ("pickup_location_code", S), ("closed_gmt", TS), ("close_code", S))

PATRON_RECORDS = _schema(
    ("record_id", L), ("ptype_code", I), ("home_library_code", S),
    ("expiration_date_gmt", TS), ("block_until_date_gmt", TS),
    ("owed_amt", T.DecimalType(30, 6)), ("activity_gmt", TS), ("created_gmt", TS))

RECORD_METADATA = _schema(
    ("id", L), ("record_type_code", S), ("record_num", I),
    ("creation_date_gmt", TS), ("record_last_updated_gmt", TS),
    ("deletion_date_gmt", TS))

BIB_RECORDS = _schema(
    ("record_id", L), ("bcode2", S), ("cataloging_date_gmt", TS),
    ("publish_year", I), ("best_title", S), ("best_title_norm", S),
    ("best_author", S), ("best_author_norm", S),
    ("location_codes", T.ArrayType(S, True)))

VARFIELDS = _schema(
    ("id", L), ("record_id", L), ("varfield_type_code", S), ("marc_tag", S),
    ("occ_num", I), ("field_content", S))

VOLUME_LINKS = _schema(
    ("id", L), ("bib_record_id", L), ("volume_record_id", L))

ITEM_RECORDS = _schema(
    ("record_id", L), ("bib_record_id", L), ("volume_record_id", L),
    ("items_display_order", I), ("item_status_code", S), ("itype_code_num", I),
    ("location_code", S), ("call_number_norm", S), ("barcode", S))

CHECKOUTS = _schema(
    ("id", L), ("item_record_id", L), ("patron_record_id", L),
    ("checkout_gmt", TS), ("due_gmt", TS), ("renewal_count", I))

ORDER_LINES = _schema(
    ("order_record_id", L), ("bib_record_id", L), ("order_status_code", S),
    ("copies", I), ("location_code", S), ("received_gmt", TS),
    ("order_date_gmt", TS))

MATERIAL_TYPES = _schema(
    ("material_property_id", I), ("code", S), ("name", S), ("display_order", I))

LIBRARY_LOCATIONS = _schema(
    ("code", S), ("branch_code_num", I), ("is_public", B), ("name", S))

LIBRARY_BRANCHES = _schema(("code_num", I), ("name", S))

# Source tables in load order, with their schemas.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "hold_requests": HOLD_REQUESTS,
    "record_metadata": RECORD_METADATA,
    "volume_links": VOLUME_LINKS,
    "bib_records": BIB_RECORDS,
    "patron_records": PATRON_RECORDS,
    "item_records": ITEM_RECORDS,
    "checkouts": CHECKOUTS,
    "order_lines": ORDER_LINES,
    "varfields": VARFIELDS,
    "material_types": MATERIAL_TYPES,
    "library_locations": LIBRARY_LOCATIONS,
    "library_branches": LIBRARY_BRANCHES,
}

# Archives lie beside the source tables; a snapshot of a date leaves them out.
LOAN_HISTORY = _schema(
    ("id", L), ("item_record_id", L), ("patron_record_id", L), ("checkout_gmt", TS),
    ("due_gmt", TS), ("checkin_gmt", TS), ("renewal_count", I))

ARCHIVE_SCHEMAS: dict[str, T.StructType] = {"hold_history": HOLD_HISTORY, "loan_history": LOAN_HISTORY}

# Small fixed lookup tables: their size does not grow with the catalog, so
# they may be broadcast.
LOOKUP_TABLES = ("material_types", "library_locations", "library_branches")
