"""The first-octet fraud rule.

A client is fraudulent when the text of its address before the first dot
equals a listed octet. The comparison is on text, so ``010`` and ``100`` do
not match ``10``, while ``10.example.org`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logscreen.functions.text import first_token, has_visible_char

# First octets on the built-in blocklist, in the order they are listed.
DEFAULT_BLOCKED_OCTETS: tuple[str, ...] = (
    "10", "11", "12", "13", "14", "15", "16", "91",
    "92", "112", "126", "163", "194", "198", "212", "224",
)


def first_octet(value: Column | str) -> Column:
    """The client token's text before its first dot (all of it without a dot).

    Null when the line is null or blank or its first token is blank, so
    malformed lines never match any octet.
    """
    v = F.col(value) if isinstance(value, str) else value
    token = first_token(v)
    return F.when(has_visible_char(v) & has_visible_char(token),
                  F.substring_index(token, ".", 1))


def in_default_blocklist(octet: Column | str) -> Column:
    """Never-null membership of an octet in :data:`DEFAULT_BLOCKED_OCTETS`."""
    o = F.col(octet) if isinstance(octet, str) else octet
    return F.coalesce(o.isin(*DEFAULT_BLOCKED_OCTETS), F.lit(False))
