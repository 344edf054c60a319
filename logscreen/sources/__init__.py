"""Reading log records and publishing results.

``topic`` turns landed or live topic records into decoded log records,
``files`` prepares raw access-log files for publishing, and ``sinks`` writes
alerts, audit lines, quarantine rows and metric documents.
"""

from logscreen.sources.files import (
    counted_landing_lines,
    file_ingest_summary,
    lines_of,
    read_log_file_lines,
    read_log_lines,
)
from logscreen.sources.sinks import (
    KafkaTopic,
    publish_files,
    write_audit_log,
    write_json_document,
    write_table,
    write_topic,
)
from logscreen.sources.topic import (
    decode_records,
    decode_tokens,
    duplicate_deliveries,
    read_landed_topic,
    read_log_topic,
)

__all__ = [
    "KafkaTopic",
    "counted_landing_lines",
    "decode_records",
    "decode_tokens",
    "duplicate_deliveries",
    "file_ingest_summary",
    "lines_of",
    "publish_files",
    "read_landed_topic",
    "read_log_file_lines",
    "read_log_lines",
    "read_log_topic",
    "write_audit_log",
    "write_json_document",
    "write_table",
    "write_topic",
]
