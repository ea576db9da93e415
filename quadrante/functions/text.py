"""Text folding for label comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precomposed Portuguese letters with their base letters, position by position.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucAAAAAEEEEIIIIOOOOOUUUUC"

# Combining marks that follow a base letter in decomposed text: grave, acute,
# circumflex, tilde, diaeresis and cedilla.
_COMBINING = "\u0300\u0301\u0302\u0303\u0308\u0327"


def fold_accents(col: Column | str) -> Column:
    """Remove accents whether a letter is precomposed (``é``) or decomposed
    (``e`` followed by a combining mark), so both spellings compare equal."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.translate(c, _COMBINING, ""), _ACCENTED, _PLAIN)
