"""logscreen: screening request logs for fraud on Spark.

Keys raw log lines by client address, flags clients whose first octet is
blocklisted and clients that exceed a request rate in a tumbling window,
merges both findings into one alert stream, and maintains the monitoring
metrics, for stored tables and live streams alike.

Start with :class:`logscreen.plans.screening.Screening` (the dataflow over a
landed topic), :mod:`logscreen.plans.queries` (one function per result),
:mod:`logscreen.plans.jobs` (jobs that write outputs) and
:mod:`logscreen.streaming.queries` (the live pipeline).
"""

from logscreen.plans.screening import Screening

__all__ = ["Screening"]
__version__ = "0.1.0"
