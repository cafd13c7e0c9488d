"""Text expressions used by cleaning: the lenient integer rule and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer text: optional sign and ASCII digits, surrounded by any number of
# characters U+0000 to U+0020 (spaces, tabs, line breaks and other controls).
_INT_TEXT = r"^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Integer value of a text, or NULL when the text is not a 32-bit integer.

    Surrounding characters U+0000 to U+0020 are ignored; anything else that
    is not an optional sign followed by ASCII digits gives NULL, as do values
    outside the 32-bit signed range. Never raises, so a bad value keeps its row.
    """
    digits = F.regexp_extract(_col(c), _INT_TEXT, 1)
    return F.when(digits != "", digits.try_cast("int")).cast("int")


def is_lenient_int(c: Column | str) -> Column:
    """True when ``lenient_int`` gives a value, False for other non-NULL texts."""
    return F.when(_col(c).isNotNull(), lenient_int(c).isNotNull())


def normalize_text(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces and upper-case.

    Tabs and no-break spaces are kept, so values carrying them stay distinct.
    """
    return F.upper(F.trim(_col(c)))


def is_blank(c: Column | str) -> Column:
    """True for empty texts and texts made only of U+0020 spaces."""
    return F.trim(_col(c)) == ""


#: The long-form post id prefix and the short form that events use.
LONG_ID_PREFIX = "P100"
SHORT_ID_PREFIX = "P1"


def repair_post_id(c: Column | str, pattern: str = LONG_ID_PREFIX,
                   replacement: str = SHORT_ID_PREFIX) -> Column:
    """Replace every occurrence of ``pattern`` in the id with ``replacement``.

    A plain text replacement, applied once: it is not idempotent and may map
    two raw ids to the same repaired id.
    """
    return F.replace(_col(c), F.lit(pattern), F.lit(replacement))
