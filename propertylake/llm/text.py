"""How the text operators cut texts into words.

Both cuts work on UTF-8 bytes: every ASCII rule below touches single bytes
only, so accented letters and other scripts pass through whole.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEPT = {ord(c): ord(c.lower()) for c in string.ascii_letters + string.digits}
# Letters in lower case, digits and all non-ASCII bytes stay; the rest separates words.
_ALNUM = bytes(b if b >= 0x80 else _KEPT.get(b, 0x20) for b in range(256))


def spaced_words(text: str | None) -> list[bytes]:
    """Runs between ASCII white space, as written; null has none."""
    return (text or "").encode().split()


def lower_spaced_words(text: str | None) -> list[bytes]:
    """Runs between ASCII white space with A-Z in lower case; null has none."""
    return (text or "").encode().lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters and digits, A-Z in lower case, punctuation left out; null has none."""
    return (text or "").encode().translate(_ALNUM).split()


def with_added(df: DataFrame, row: str, added: dict[str, Column]) -> DataFrame:
    """The fields of struct column ``row`` followed by ``added``; an added name replaces a field of that name."""
    fields = df.schema[row].dataType.fieldNames()
    kept = [F.col(row)[name].alias(name) for name in fields if name not in added]
    return df.select(*kept, *(column.alias(name) for name, column in added.items()))
