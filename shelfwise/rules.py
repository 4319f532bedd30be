"""Code lists and thresholds of the holds reports.

The defaults reproduce the library's published report rules. Every job takes
a ``Rules`` value, so a library can change a limit or a routing rule without
touching job code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Patron types whose holds count as active demand.
COUNTED_PTYPES = (0, 1, 2, 3, 5, 6, 10, 11, 12, 15, 22, 30, 31, 32, 40, 41, 196)

# Copy statuses that make a copy holdable when it is not long overdue.
ACTIVE_STATUSES = ("-", "!", "b", "p", "(", "@", ")", "_", "=", "+")


@dataclass(frozen=True)
class RatioCondition:
    """One clause of the holds-per-copy limit.

    The clause applies when the material code is in ``codes`` (or, with
    ``negate``, not in them); the target breaches when its ratio exceeds
    ``limit``. Clauses are ORed, so a code may meet several.
    """

    codes: tuple[str, ...]
    limit: float
    negate: bool = False


# Title-level clauses: DVD and Blu-ray 9, audio and kits 6, anything else
# not in the first two groups' non-Blu-ray codes 3 (so Blu-ray breaches at 3).
TITLE_RATIO_RULES = (
    RatioCondition(("g", "r"), 9.0),
    RatioCondition(("i", "j", "q", "8"), 6.0),
    RatioCondition(("g", "i", "j", "q", "8"), 3.0, negate=True),
)

# Volume-level clauses: code 8 is not in the six group for volumes.
VOLUME_RATIO_RULES = (
    RatioCondition(("g",), 9.0),
    RatioCondition(("i", "j", "q"), 6.0),
    RatioCondition(("g", "i", "j", "q"), 3.0, negate=True),
)


@dataclass(frozen=True)
class MaterialRule:
    """``material/itype`` match of the second routing tier.

    ``material`` or ``itype`` None means any value (NULL included).
    ``keyword`` is None, or one of ``fiction``, ``not fiction``, ``easy``,
    ``not easy``: a case-insensitive substring test of the call number,
    where a NULL call number satisfies neither a test nor its negation.
    """

    material: str | None
    itype: int | None
    keyword: str | None = None


# First tier: departments by two-character shelving-location prefix, in order.
LOCATION_ROUTES = (
    ("pop", ("1p", "1f")),
    ("irf", ("2e", "2g", "2r", "2s", "2n", "3a", "3h", "3l", "3r")),
    ("tee", ("2t", "2k")),
    ("clc", ("1c", "1l")),
    ("gen", ("3c", "3g", "3e")),
    ("mag", ("2m",)),
)

M = MaterialRule
# Second tier: departments by material code, first item type and call-number
# keywords, in order. The first matching rule of the first listed department wins.
MATERIAL_ROUTES = (
    ("out", (M("l", 20), M("q", 93))),
    ("pop", (M("a", 0, "fiction"), M("5", None), M("i", 70), M("g", 100),
             M("g", 101), M("7", None), M("j", 77), M("q", 90), M("h", None),
             M("m", None, "not easy"))),
    ("irf", (M(None, 0, "not fiction"), M("s", 30), M("c", 157), M("a", 10))),
    ("tee", (M("i", 72), M("g", 100), M("g", 101), M("l", 24), M("s", 32),
             M("q", 92))),
    ("clc", (M(None, 2), M("i", 71), M("l", 22), M("s", 31), M("j", 78),
             M("c", 159), M("q", 91), M("m", None, "easy"))),
    ("gen", (M("a", 46),)),
)
del M

FALLBACK_DEPARTMENT = "other"

# Department datasets of the no-copies report, 'all' first.
DEPARTMENTS = ("all", "other", "out", "pop", "irf", "tee", "clc", "gen", "mag")


@dataclass(frozen=True)
class Rules:
    counted_ptypes: tuple[int, ...] = COUNTED_PTYPES
    active_statuses: tuple[str, ...] = ACTIVE_STATUSES
    transit_status: str = "t"
    active_age_limit_days: int = 60
    aged_hold_days: int = 90
    excluded_bcode2: tuple[str, ...] = ("s", "n")
    title_ratio_rules: tuple[RatioCondition, ...] = TITLE_RATIO_RULES
    volume_ratio_rules: tuple[RatioCondition, ...] = VOLUME_RATIO_RULES
    outreach_pickup: str = "os"
    multi_location: str = "multi"
    open_order_status: str = "o"
    location_routes: tuple = LOCATION_ROUTES
    material_routes: tuple = MATERIAL_ROUTES
    fallback_department: str = FALLBACK_DEPARTMENT
    departments: tuple[str, ...] = field(default=DEPARTMENTS)


DEFAULT_RULES = Rules()


def as_date(value) -> dt.date:
    """Accept a date, datetime or ISO string as a report date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
