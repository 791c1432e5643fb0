"""Column names and character classes shared by the operators."""

from __future__ import annotations

# The eight columns of a postings table, in the order of the CSV header.
POSTING_COLUMNS = (
    "Title",
    "Company",
    "Location",
    "Type",
    "Level",
    "YearsExp",
    "Country",
    "Skills",
)

# White space as the skill-phrase rules define it: space, tab, line feed,
# vertical tab, form feed and carriage return (Java's \s).  Written as a regex
# character-class body so it stays ASCII-only; Unicode spaces are not white
# space here.
WHITESPACE_CLASS = r" \t\n\x0B\f\r"
