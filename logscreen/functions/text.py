"""Text handling for raw log lines.

A line is interpreted only up to its first U+0020 space: that token is the
client address. "Blank" follows the JVM's ``String.trim`` notion: every
character is U+0020 or below, so tabs, CR and LF count as blank but a
byte-order mark (U+FEFF) does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character above U+0020 makes a string non-blank.
_VISIBLE = r"[^\x00-\x20]"


def utf8_text(col: Column | str) -> Column:
    """Decode a binary column as UTF-8 text.

    Each ill-formed sequence becomes U+FFFD, following the Unicode standard's
    substitution of maximal subparts; null stays null. Nothing is trimmed or
    normalized.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def text_digest(col: Column | str) -> Column:
    """The SHA-256 digest of a text in 32 bytes, to compare long texts exactly; empty for null.

    As it is never null, Spark does not compute it a second time to leave out nulls.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.unhex(F.sha2(c, 256)), F.lit("").cast("binary"))


def client_token(raw: Column | str) -> Column:
    """The first token of a binary line, decoded as UTF-8.

    Splits the raw bytes at the first 0x20 byte and decodes only what comes
    before it. This equals ``first_token(utf8_text(raw))``: replacement of an
    ill-formed sequence never spans a 0x20 byte, so splitting and decoding
    commute, and a long line is never decoded as a whole.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(F.substring_index(c.cast("string"), " ", 1))


def has_visible_char(col: Column | str) -> Column:
    """True when the text holds a character above U+0020; null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(_VISIBLE)


def is_blank(col: Column | str) -> Column:
    """True for null text or text made only of characters U+0020 and below."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | ~has_visible_char(c)


def first_token(col: Column | str) -> Column:
    """Text before the first U+0020 space, or all of it when there is none.

    Tabs and other characters do not split; null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, " ", 1)
