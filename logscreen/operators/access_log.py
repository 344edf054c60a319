"""Access-log lines as typed columns.

A line fits when its whole text reads::

    client ident user [time] "method target protocol" status bytes "referer" "agent"

with single spaces between the parts and at most one carriage return at the
end. Lines that do not fit go to quarantine; nothing is trimmed or repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscreen.functions.clock import log_time
from logscreen.operators.fraud import Scanner, flag_fraud, fraud_alerts
from logscreen.operators.keying import key_by_ip
from logscreen.operators.windows import (
    DEFAULT_THRESHOLD,
    DEFAULT_WINDOW_SECONDS,
    suspicious_alerts,
    suspicious_ips,
    window_counts,
)

_PART = r'[^" ]+'
LINE_LAYOUT = (rf'\A{_PART} {_PART} {_PART} \[[^\]]{{26}}\] "{_PART} {_PART} {_PART}" '
               r'[0-9]{3} ([0-9]{1,18}|-) "[^"]*" "[^"]*"\r?\z')

ACCESS_LOG_COLUMNS = ["partition", "offset", "ts", "ip", "logged_at", "method", "target",
                      "protocol", "status", "bytes", "referer", "agent"]


def line_time(value: Column) -> Column:
    """The instant between a line's first ``[`` and the next ``]``; null if missing or invalid."""
    return log_time(F.regexp_extract(value, r"\[([^\]]*)\]", 1))


def _parsed(records: DataFrame) -> DataFrame:
    """Records with ``ip``, ``logged_at`` and ``_quoted``: the line cut at its quotes.

    ``logged_at`` is null for a line that does not fit.
    """
    quoted = F.split("value", '"')
    # The text before the first quote ends with the 26 characters of the time and "] ".
    time = F.substring(F.substring_index("value", '"', 1), -28, 26)
    return (key_by_ip(records)
            .withColumn("_quoted", quoted)
            .withColumn("logged_at", F.when(F.col("value").rlike(LINE_LAYOUT), log_time(time))))


def access_log_table(records: DataFrame) -> DataFrame:
    """One typed row for each record whose line fits the layout.

    ``bytes`` is null where the line has ``-``. The other parts are kept as written.
    """
    request = F.split(F.col("_quoted")[1], " ")
    numbers = F.split(F.col("_quoted")[2], " ")
    return _parsed(records).where(F.col("logged_at").isNotNull()).select(
        "partition", "offset", "ts", "ip", "logged_at",
        request[0].alias("method"), request[1].alias("target"), request[2].alias("protocol"),
        numbers[1].cast("int").alias("status"), numbers[2].try_cast("bigint").alias("bytes"),
        F.col("_quoted")[3].alias("referer"), F.col("_quoted")[5].alias("agent"))


def unparsed_lines(records: DataFrame) -> DataFrame:
    """The records that :func:`access_log_table` leaves out, unchanged."""
    return _parsed(records).where(F.col("logged_at").isNull()).select(*records.columns)


def screen_log_lines(lines: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                     threshold: int = DEFAULT_THRESHOLD, scanner: Scanner | None = None) -> DataFrame:
    """Alerts of both rules over archived log lines, by the time written in each line.

    ``lines`` has ``path, line_no, key, value``. Archived lines have no arrival
    order, so none is late. A line without a valid time can raise a fraud
    alert but counts in no window.
    """
    flagged = (flag_fraud(key_by_ip(lines), scanner).withColumn("ts", line_time(F.col("value")))
               .select("path", "line_no", "ts", "ip", "is_fraud"))
    timed = flagged.where(F.col("ip").isNotNull() & F.col("ts").isNotNull())
    fast = suspicious_alerts(suspicious_ips(window_counts(timed, window_seconds), threshold))
    fraud = fraud_alerts(flagged).select(F.lit("FRAUD").alias("type"), "ip", "message", "ts", "path", "line_no")
    return fraud.unionByName(
        fast.select(F.lit("SUSPICIOUS").alias("type"), "ip", "message", "ts", "window_start", "requests"),
        allowMissingColumns=True)
