"""Text clean-up expressions.

``trim`` only removes ASCII blanks; the exports also pad values with tabs,
no-break spaces and em spaces, so stripping names every Unicode white-space
character.  Trimming looks at the ends of a text only; a regular expression
would search all of it, which took half of the time of cleaning a table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space (blank, tab, no-break space, ...).
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalize_email(col: Column | str) -> Column:
    """Strip, then lower-case (Unicode lower case)."""
    return F.lower(strip_text(col))
