"""Column -> Column expressions built only from Spark's built-in functions."""

from jobscope.functions.text import shorten, skill_phrases, skill_words
from jobscope.functions.experience import min_years
from jobscope.functions.numeric import decimal_value, is_decimal_number

__all__ = [
    "decimal_value",
    "is_decimal_number",
    "min_years",
    "shorten",
    "skill_phrases",
    "skill_words",
]
