"""Pearson correlation as aggregate expressions that never raise.

Spark's ``corr`` raises a division-by-zero error under ANSI mode when a
variance is zero.  The expressions here use the regression aggregates,
which are computed with numerically stable central moments over the rows
where both values are present, and return null when the correlation is
undefined (fewer than two pairs or a zero variance).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climaledger.functions.text import col_of


def pearson_parts(y: Column | str, x: Column | str, prefix: str) -> list[Column]:
    """Aggregates (n, sxx, syy, sxy) for one pair, named with a prefix."""
    y, x = col_of(y), col_of(x)
    return [
        F.regr_count(y, x).alias(f"{prefix}_n"),
        F.regr_sxx(y, x).alias(f"{prefix}_sxx"),
        F.regr_syy(y, x).alias(f"{prefix}_syy"),
        F.regr_sxy(y, x).alias(f"{prefix}_sxy"),
    ]


def pearson_from_parts(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """r from co-moments; null when n < 2 or either variance is zero."""
    return F.when((n >= 2) & (sxx > 0) & (syy > 0),
                  sxy / F.sqrt(sxx * syy))


def pearson(y: Column | str, x: Column | str) -> Column:
    """Aggregate: Pearson r over complete pairs, null when undefined."""
    y, x = col_of(y), col_of(x)
    return pearson_from_parts(F.regr_count(y, x), F.regr_sxx(y, x),
                              F.regr_syy(y, x), F.regr_sxy(y, x))
