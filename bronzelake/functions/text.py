"""Text checks for published titles and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters.
WORD = r"\p{L}+"
LATIN_LETTER = r"[A-Za-z]"
CYRILLIC_LETTER = r"[\x{0400}-\x{04FF}]"
# A value starting or ending with a character of the Unicode White_Space property.
EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}|\p{IsWhite_Space}\z"


def mixed_script_words(text: Column) -> Column:
    """Words that contain both a Latin and a Cyrillic letter, in order of occurrence."""
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    return F.filter(words, lambda w: w.rlike(LATIN_LETTER) & w.rlike(CYRILLIC_LETTER))


def has_edge_white_space(text: Column) -> Column:
    return text.rlike(EDGE_WHITE_SPACE)


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
