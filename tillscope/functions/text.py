"""Cleaning helpers for exported text fields."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive ranges of code points with the Unicode White_Space property.
WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in WHITE_SPACE_RANGES for code in range(first, last + 1)
)
# Sentinel strings that represent null in exports.
MISSING_VALUES = ("", "nan", "None")


def clean_text(column: str) -> Column:
    """Trim whitespace from a text column, returning null if the result is in ``MISSING_VALUES``."""
    text = f"`{column}`"
    trimmed = f"btrim({text}, '{WHITE_SPACE}')"
    # Fast path: trimming by a character set decodes the whole string; checking both ends lets most values skip it.
    return F.expr(f"""
        CASE WHEN {text} IN {MISSING_VALUES} THEN NULL
             WHEN {text} >= '!' AND {text} < '~' AND substring(binary({text}), -1, 1) BETWEEN X'21' AND X'7E'
                  THEN {text}
             WHEN {trimmed} NOT IN {MISSING_VALUES} THEN {trimmed}
        END
    """)


def lower_for_ascii_search(column: str) -> Column:
    """Lowercase text for ASCII matching without ``lower``, whose case mapping tables take seconds to load.

    Besides A-Z, only the Kelvin sign and the dotted capital I have a lowercase form containing a letter in a-z.
    """
    decomposed = F.replace(column, F.lit("\u0130"), F.lit("i\u0307"))
    return F.translate(
        decomposed, string.ascii_uppercase + "\u212a", string.ascii_lowercase + "k"
    )
