"""Minimum years of experience from free text such as ``3-5 Yrs of Exp``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token is the text before the first '-', '+' or space.
_TOKEN = r"^[^-+ ]*"
# A token of ASCII digits with at most one '.'; group 1 is the whole part.
_NUMBER = r"^([0-9]*)(?:\.[0-9]*)?\z"


def min_years(years_exp: Column | str) -> Column:
    """Integer minimum years, or null if the text does not start with one.

    ``1-3 Yrs`` gives 1, ``10+`` 10, ``007`` 7, ``1.5 years`` 1, ``.5`` 0 and
    the lower-case word ``null`` 0.  ``NULL``, leading spaces or signs,
    exponents, words and values above 2147483647 give null.
    """
    c = F.col(years_exp) if isinstance(years_exp, str) else years_exp
    token = F.regexp_extract(c, _TOKEN, 0)
    whole = F.regexp_extract(token, _NUMBER, 1)
    numeric = (token != "") & token.rlike(_NUMBER)
    return (
        F.when(token == "null", F.lit(0))
        .when(numeric, F.when(whole == "", F.lit("0")).otherwise(whole).try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )
