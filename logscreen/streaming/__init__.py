"""The screening jobs on live streams.

Every micro-batch passes through the same stages, each of which writes its
table once (see :mod:`~logscreen.streaming.runs`):

1. :func:`~logscreen.streaming.screen.screen_batch` keys and flags records,
   drops re-landed copies and applies the exact lateness rule.
2. :func:`~logscreen.streaming.windows.count_batch` updates the window counts.
3. :func:`~logscreen.streaming.alerts.alert_batch` writes the alert table, the
   alert topic and the audit log.
4. :func:`~logscreen.streaming.metrics.metrics_batch` updates the metric tables,
   from which :func:`~logscreen.streaming.metrics.read_snapshot` assembles
   the dashboard snapshot at any time.
"""
