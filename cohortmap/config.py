"""Domain configuration: the values the pipeline is parameterised with.

The operators in this package know nothing about provinces or districts; this
module holds the one configuration they are run with. Every value here must
stay exactly as written, because the published report depends on it.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Default report date used when a caller does not pass one.
DEFAULT_AS_OF = _dt.date(2025, 2, 28)

# Inclusive age range of the cohort, in completed years.
COHORT_AGES = (0, 18)


# District -> subdistricts of the province, in the order the report lists them.
# Six districts, 32 uniquely named subdistricts.
AREA_HIERARCHY: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Cape Town", ("Eastern", "Khayelitsha", "Klipfontein", "Mitchells Plain",
                   "Northern", "Southern", "Tygerberg", "Western")),
    ("Cape Winelands", ("Breede Valley", "Drakenstein", "Langeberg",
                        "Stellenbosch", "Witzenberg")),
    ("Central Karoo", ("Beaufort West", "Laingsburg", "Prince Albert")),
    ("Garden Route", ("Bitou", "George", "Hessequa", "Kannaland", "Knysna",
                      "Mossel Bay", "Oudtshoorn")),
    ("Overberg", ("Cape Agulhas", "Overstrand", "Swellendam", "Theewaterskloof")),
    ("West Coast", ("Bergrivier", "Cederberg", "Matzikama", "Saldanha Bay",
                    "Swartland")),
)


def hierarchy_rows() -> list[tuple[int, str, str]]:
    """(row_id, district, subdistrict) rows of the area hierarchy, numbered from 1."""
    rows = []
    for district, subdistricts in AREA_HIERARCHY:
        for sub in subdistricts:
            rows.append((len(rows) + 1, district, sub))
    return rows


@dataclass(frozen=True)
class Alias:
    """Rewrite a whole value that is text-equal to one of ``sources`` to ``target``."""

    column: str
    sources: tuple[str, ...]
    target: str


@dataclass(frozen=True)
class Strip:
    """Remove every occurrence of ``phrase`` from a column, ignoring case, without trimming."""

    column: str
    phrase: str


# Ordered edits that clean geocoder and lookup area names. The order matters:
# 'Local Municipality' must go before 'Municipality', or 'Local' is left behind.
CLEANING_STEPS: tuple[Alias | Strip, ...] = (
    Alias("district", ("Cape Town Metro", "City of Cape Town Metropolitan Municipality"), "Cape Town"),
    Strip("district", "District Municipality"),
    Alias("district", ("Eden",), "Garden Route"),
    Strip("subdistrict", "cape town "),
    Strip("subdistrict", "Health sub-District"),
    Strip("subdistrict", "Local Municipality"),
    Strip("subdistrict", "Municipality"),
    Alias("subdistrict", ("Browns Farm, Cross Roads, Philippi, Nyanga and Guguletu",), "Mitchells Plain"),
)


@dataclass(frozen=True)
class KeywordRule:
    """Place an address in an area when any of ``lines`` contains any of ``needles``.

    Matching ignores case; needles are literal text. An ``overriding`` rule wins
    over every guarded rule, whatever its number.
    """

    number: int
    lines: tuple[str, ...]
    needles: tuple[str, ...]
    district: str
    subdistrict: str
    overriding: bool = False


# The thirteen keyword rules, by number. Both spellings 'phillipi' and
# 'philippi' occur in the data and are kept. Rule 4 overrides all others.
KEYWORD_RULES: tuple[KeywordRule, ...] = (
    KeywordRule(1, ("line3",), ("(kli)",), "Cape Town", "Klipfontein"),
    KeywordRule(2, ("line3",), ("phillipi (sou)",), "Cape Town", "Mitchells Plain"),
    KeywordRule(3, ("line3",), ("cape town (sou)",), "Cape Town", "Southern"),
    KeywordRule(4, ("line3",), ("phillipi (mit)",), "Cape Town", "Mitchells Plain", overriding=True),
    KeywordRule(5, ("line3",), ("khayelitsha", "(kha)"), "Cape Town", "Khayelitsha"),
    KeywordRule(6, ("line3",), ("greenpoint",), "Cape Town", "Western"),
    KeywordRule(7, ("line3", "line4"), ("clanwilliam",), "West Coast", "Cederberg"),
    KeywordRule(8, ("line1", "line2", "line3"), ("philippi",), "Cape Town", "Mitchells Plain"),
    KeywordRule(9, ("line3",), ("(tyg)",), "Cape Town", "Tygerberg"),
    KeywordRule(10, ("line3",), ("parliament",), "Cape Town", "Northern"),
    KeywordRule(11, ("line3",), ("camps bay",), "Cape Town", "Eastern"),
    KeywordRule(12, ("line3",), ("parow (nor)",), "Cape Town", "Northern"),
    KeywordRule(13, ("line3",), ("(wes)",), "Cape Town", "Western"),
)

ADDRESS_LINES = ("line1", "line2", "line3", "line4")

# A line containing this text, in any case, marks a placeholder address.
PLACEHOLDER_MARK = "xx"

# Raw sex codes (after upper-casing and removing trailing blanks) recoded to 'Unknown'.
UNKNOWN_SEX_CODES = ("I", "U", "UNKNOWN", "")
UNKNOWN_SEX = "Unknown"
# Sexes that the report's total rows count, in report order.
TOTAL_SEXES = ("M", "F", "Unknown")


@dataclass(frozen=True)
class Labels:
    """Text the report writes for buckets, fallbacks and total rows."""

    unknown_district: str = "Unknown District"
    unknown_subdistrict: str = "Unknown Subdistrict"
    outside: str = "Outside Province"
    province_total: str = "Province Total"
    # Two blanks between 'Province' and 'Total' are part of the published label.
    outside_total: str = "Outside Province  Total"
    grand_total: str = "Grand Total"
    total_age: str = "0 - 18"


LABELS = Labels()

# Location buckets, in the order they are tried.
BUCKETS = ("mapped", "no_address", "rule", "outside")


@dataclass(frozen=True)
class PipelineConfig:
    """Everything the population report is parameterised with."""

    ages: tuple[int, int] = COHORT_AGES
    cleaning: tuple[Alias | Strip, ...] = CLEANING_STEPS
    rules: tuple[KeywordRule, ...] = KEYWORD_RULES
    labels: Labels = field(default_factory=Labels)
    # Largest lookup (rows) that is broadcast to every executor; beyond it the
    # join falls back to a shuffle.
    broadcast_rows: int = 200_000


DEFAULT_CONFIG = PipelineConfig()
