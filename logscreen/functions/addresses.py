"""IP addresses in text: IPv4 numbers, and the network an address belongs to."""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A decimal from 0 to 255, leading zeros allowed.
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IPV4 = rf"\A{BYTE}(?:\.{BYTE}){{3}}\z"


def without_comma(text: Column) -> Column:
    """The text without one trailing comma, as proxies append it."""
    return F.regexp_replace(text, r",\z", "")


def ipv4_number(text: Column) -> Column:
    """The address ``a.b.c.d`` as a number; null for any other text. Leading zeros are never octal."""
    parts = F.split(F.when(text.rlike(_IPV4), text), r"\.")
    return F.aggregate(parts, F.lit(0).cast("bigint"), lambda number, part: number * 256 + part.try_cast("bigint"))


def ipv4_text(number: Column) -> Column:
    """A number as ``a.b.c.d``."""
    return F.concat_ws(".", *[F.shiftright(number, shift).bitwiseAND(F.lit(255)).cast("string")
                              for shift in (24, 16, 8, 0)])


def _ipv6_network(text: str | None) -> str | None:
    try:
        address = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    if address.scope_id is not None:
        return None
    if address.ipv4_mapped:
        return str(ipaddress.ip_network((address.ipv4_mapped, 24), strict=False))
    return str(ipaddress.ip_network((address, 64), strict=False))


@F.pandas_udf(T.StringType())
def _ipv6_networks(texts: pd.Series) -> pd.Series:
    return texts.map(_ipv6_network, na_action="ignore")


def network(ip: Column) -> Column:
    """An IPv4 address's first 24 bits or an IPv6 address's first 64, like ``203.0.113.0/24``.

    One trailing comma is ignored. IPv4-mapped addresses count as IPv4. Null for
    texts that are no address.
    """
    text = without_comma(ip)
    number = ipv4_number(text)
    first = ipv4_text(number.bitwiseAND(F.lit(0xFFFFFF00)))
    return (F.when(number.isNotNull(), F.concat(first, F.lit("/24")))
            .otherwise(_ipv6_networks(F.when(text.contains(":"), text))))
