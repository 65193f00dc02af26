"""Code recodes applied to captured values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortmap.config import UNKNOWN_SEX, UNKNOWN_SEX_CODES


def recode_sex(c: Column | str, unknown_codes=UNKNOWN_SEX_CODES, unknown=UNKNOWN_SEX) -> Column:
    """Normalise a captured sex code.

    NULL stays NULL. Otherwise the code is upper-cased with trailing blanks removed,
    and the codes in ``unknown_codes`` become ``unknown``; any other code passes through.
    """
    c = F.col(c) if isinstance(c, str) else c
    norm = F.upper(F.rtrim(c))
    return F.when(norm.isin(list(unknown_codes)), F.lit(unknown)).otherwise(norm)
