"""Column -> Column expressions built only from Spark's built-in functions."""

from cohortmap.functions.codes import recode_sex
from cohortmap.functions.dates import add_years, age_in_years, as_of_date, year_diff
from cohortmap.functions.text import (
    all_null,
    contains_any,
    contains_ci,
    count_containing,
    match_key,
    strip_phrase,
    text_equal_any,
)

__all__ = [
    "add_years", "age_in_years", "all_null", "as_of_date", "contains_any", "contains_ci",
    "count_containing", "match_key", "recode_sex", "strip_phrase", "text_equal_any", "year_diff",
]
