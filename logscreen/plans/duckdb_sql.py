"""DuckDB SQL stating what the batch screening queries return.

These are independent, brute-force formulations (global windows, plain
GROUP BY) over the raw tables registered as views ``log_topic_records``,
``log_file_lines`` and ``octet_blocklist``. The tests run them next to the
Spark queries and compare the results.

Decoding differs on one point: DuckDB cannot replace ill-formed UTF-8 the
way the Spark side does, so these statements drop ill-formed bytes. The
client token sits before any such bytes, so every query below that does not
return the full line text is unaffected.
"""

# Decoded records, one per topic coordinate; the client token and address.
_BASE = r"""
WITH records AS (
  SELECT topic, "partition", "offset", "timestamp" AS ts,
         coalesce(try(decode("key")), decode("key", 'ignore')) AS "key",
         coalesce(try(decode("value")), decode("value", 'ignore')) AS "value"
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_topic_records)
), keyed AS (
  SELECT *, split_part("value", ' ', 1) AS token,
         CASE WHEN regexp_matches(split_part("value", ' ', 1), '[^\x00-\x20]')
              THEN split_part("value", ' ', 1) ELSE "key" END AS ip
  FROM records
), octets AS (
  SELECT *, CASE WHEN regexp_matches("value", '[^\x00-\x20]') AND regexp_matches(token, '[^\x00-\x20]')
                 THEN split_part(token, '.', 1) END AS first_octet
  FROM keyed
), flagged AS (
  SELECT *, coalesce(first_octet IN ('10', '11', '12', '13', '14', '15', '16', '91',
                                     '92', '112', '126', '163', '194', '198', '212', '224'),
                     false) AS is_fraud
  FROM octets
), late AS (
  SELECT *, coalesce(stream_time >= window_start + INTERVAL 20 SECOND, false) AS is_late
  FROM (
    SELECT *, to_timestamp(0) + to_microseconds(epoch_us(ts) - epoch_us(ts) % 20000000) AS window_start,
           max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM flagged WHERE ip IS NOT NULL)
), counts AS (
  SELECT ip, window_start, window_start + INTERVAL 20 SECOND AS window_end,
         count(*) AS requests, max(ts) AS ts
  FROM late WHERE NOT is_late GROUP BY ip, window_start
), suspicious AS (
  SELECT * FROM counts WHERE requests > 5
), alerts AS (
  SELECT 'FRAUD' AS "type", ip, 'Fraud IP: ' || ip AS message, ts, "partition", "offset",
         CAST(NULL AS TIMESTAMPTZ) AS window_start, CAST(NULL AS BIGINT) AS requests
  FROM flagged WHERE is_fraud
  UNION ALL
  SELECT 'SUSPICIOUS', ip, 'Suspicious IP: ' || ip || ' | Requests: ' || requests, ts,
         CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), window_start, requests
  FROM suspicious
), feed AS (
  SELECT printf('%02d:%02d:%02d.%03d', ((epoch_us(ts) // 1000) % 86400000) // 3600000,
                ((epoch_us(ts) // 1000) % 3600000) // 60000, ((epoch_us(ts) // 1000) % 60000) // 1000,
                (epoch_us(ts) // 1000) % 1000) AS "time",
         "type", ip,
         CASE "type" WHEN 'FRAUD' THEN 'Fraud IP detected' ELSE 'Too many requests' END AS details,
         ts, "partition", "offset", window_start
  FROM alerts
), recent AS (
  SELECT CAST(row_number() OVER (ORDER BY ts DESC, "type" DESC, "partition" DESC, "offset" DESC, ip)
              AS INTEGER) AS position, "time", "type", ip, details, ts
  FROM feed
  ORDER BY ts DESC, "type" DESC, "partition" DESC, "offset" DESC, ip LIMIT 20
), totals AS (
  SELECT count(*) AS total_logs, count(*) FILTER (WHERE is_fraud) AS fraud_count,
         CASE WHEN count(*) = 0 THEN 0.0
              ELSE CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100
         END AS fraud_rate
  FROM flagged
)
"""

# Two-decimal text, rounding half up from the shortest decimal form of the double.
_RATE_TEXT = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(38, 2))::VARCHAR"

DECODED_KEYS = _BASE + """
SELECT "partition", "offset", ts, ip FROM keyed
"""

MALFORMED_COUNTS_BY_REASON = _BASE + r"""
, malformed AS (
  SELECT *, CASE WHEN "value" IS NULL OR NOT regexp_matches("value", '[^\x00-\x20]') THEN 'empty'
                 WHEN NOT coalesce(regexp_matches(token, '[^\x00-\x20]'), false) THEN 'invalid_format'
            END AS reason
  FROM keyed)
SELECT reason, count(*) AS records, count("key") AS keyed_records
FROM malformed WHERE reason IS NOT NULL GROUP BY reason
"""

DUPLICATE_DELIVERIES = """
SELECT "partition", "offset", count(*) AS copies
FROM log_topic_records GROUP BY "partition", "offset" HAVING count(*) > 1
"""

FRAUD_FLAGS = _BASE + """
SELECT "partition", "offset", ts, first_octet, is_fraud FROM flagged
"""

RESERVED_OCTET_FLAGS = _BASE + """
SELECT "partition", "offset", ts, first_octet,
       coalesce(regexp_matches(first_octet, '^[1-9][0-9]{0,2}$')
                AND TRY_CAST(first_octet AS INTEGER) BETWEEN 224 AND 255, false) AS is_fraud
FROM flagged
"""

BLOCKLISTED_RECORDS = _BASE + """
SELECT "partition", "offset", ts, ip, first_octet FROM flagged
WHERE first_octet IN (SELECT first_octet FROM octet_blocklist WHERE first_octet IS NOT NULL)
"""

BLOCKLIST_ENTRY_HITS = _BASE + """
SELECT e.entry, e.listings, e.sources, coalesce(h.n, 0) AS matched_records
FROM (SELECT first_octet AS entry, count(*) AS listings, count(DISTINCT source) AS sources
      FROM octet_blocklist WHERE first_octet IS NOT NULL GROUP BY first_octet) e
LEFT JOIN (SELECT first_octet, count(*) AS n FROM flagged GROUP BY first_octet) h
  ON e.entry = h.first_octet
"""

FRAUD_ALERT_MESSAGES = _BASE + """
SELECT "partition", "offset", ts, ip, 'Fraud IP: ' || ip AS message FROM flagged WHERE is_fraud
"""

FRAUD_HITS_PER_OCTET = _BASE + """
SELECT first_octet, count(*) AS fraud_records, count(DISTINCT ip) AS distinct_ips
FROM flagged WHERE is_fraud GROUP BY first_octet
"""

FRAUD_LINE_COUNT = _BASE + """
SELECT fraud_count FROM totals
"""

RECORD_COUNT = _BASE + """
SELECT total_logs FROM totals
"""

FRAUD_PERCENTAGE = _BASE + f"""
SELECT total_logs, fraud_count, fraud_rate, {_RATE_TEXT.format(x="fraud_rate")} AS fraud_rate_text
FROM totals
"""

LATE_FLAGS = _BASE + """
SELECT "partition", "offset", ts, ip, window_start, stream_time, is_late FROM late
"""

LATE_ARRIVAL_PER_PARTITION = _BASE + """
SELECT "partition", count(*) AS records, count(*) FILTER (WHERE is_late) AS late_records,
       max((epoch_us(stream_time) - epoch_us(ts)) / 1000000.0) FILTER (WHERE is_late)
         AS max_delay_seconds
FROM late GROUP BY "partition"
"""

CLIENT_WINDOW_COUNTS = _BASE + """
SELECT ip, window_start, window_end, requests FROM counts
"""

CLIENT_WINDOW_COUNTS_ALL_ROWS = _BASE + """
SELECT ip, window_start, window_start + INTERVAL 20 SECOND AS window_end, count(*) AS requests
FROM late GROUP BY ip, window_start
"""

CLIENT_PEAK_RATES = _BASE + """
, per_window AS (
  SELECT ip, s AS size, epoch_us(ts) // (s * 1000000) AS w, count(*) AS n
  FROM keyed, (VALUES (20), (60), (300)) sizes(s)
  WHERE ip IS NOT NULL
  GROUP BY ip, s, w)
SELECT ip, CAST(sum(n) FILTER (WHERE size = 20) AS BIGINT) AS records,
       max(n) FILTER (WHERE size = 20) AS peak_20s,
       max(n) FILTER (WHERE size = 60) AS peak_60s,
       max(n) FILTER (WHERE size = 300) AS peak_300s
FROM per_window GROUP BY ip
"""

WINDOWS_OVER_THRESHOLD = _BASE + """
SELECT ip, window_start, window_end, requests FROM suspicious
"""

SUSPICIOUS_ALERT_MESSAGES = _BASE + """
SELECT ip, window_start, requests, ts,
       'Suspicious IP: ' || ip || ' | Requests: ' || requests AS message
FROM suspicious
"""

RUNNING_REQUESTS = _BASE + """
SELECT "partition", "offset", ip, window_start,
       row_number() OVER (PARTITION BY ip, window_start ORDER BY ts, "partition", "offset")
         AS running_requests
FROM late WHERE NOT is_late
"""

MERGED_ALERTS = _BASE + """
SELECT "type", ip, message, ts, "partition", "offset", window_start, requests FROM alerts
"""

ALERT_TOPIC_RECORDS = _BASE + """
SELECT ip AS "key", message AS "value" FROM alerts
"""

MERGED_ALERTS_PER_RECORD = _BASE + """
, running AS (
  SELECT *, row_number() OVER (PARTITION BY ip, window_start ORDER BY ts, "partition", "offset")
              AS running_requests
  FROM late WHERE NOT is_late)
SELECT 'FRAUD' AS "type", ip, 'Fraud IP: ' || ip AS message, ts, "partition", "offset",
       CAST(NULL AS TIMESTAMPTZ) AS window_start, CAST(NULL AS BIGINT) AS requests
FROM flagged WHERE is_fraud
UNION ALL
SELECT 'SUSPICIOUS', ip, 'Suspicious IP: ' || ip || ' | Requests: ' || running_requests, ts,
       "partition", "offset", window_start, running_requests
FROM running WHERE running_requests > 5
"""

ALERT_FEED_ROWS = _BASE + """
SELECT * FROM feed
"""

LATEST_ALERTS = _BASE + """
SELECT * FROM recent
"""

ALERTS_BY_HOUR = _BASE + """
SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour,
       count(*) FILTER (WHERE "type" = 'FRAUD') AS fraud_alerts,
       count(*) FILTER (WHERE "type" = 'SUSPICIOUS') AS suspicious_alerts
FROM alerts GROUP BY 1
"""

CLIENTS_WITH_BOTH_RULES = _BASE + """
SELECT f.ip, f.n AS fraud_alerts, s.n AS suspicious_windows
FROM (SELECT ip, count(*) AS n FROM flagged WHERE is_fraud GROUP BY ip) f
JOIN (SELECT ip, count(*) AS n FROM suspicious GROUP BY ip) s ON f.ip = s.ip
"""

FRAUD_CLIENT_RANKING = _BASE + """
SELECT row_number() OVER (ORDER BY count(*) DESC, ip) AS "rank", ip, count(*) AS "count"
FROM flagged WHERE is_fraud GROUP BY ip
"""

SUSPICIOUS_CLIENT_RANKING = _BASE + """
SELECT row_number() OVER (ORDER BY count(*) DESC, ip) AS "rank", ip, count(*) AS "count"
FROM suspicious GROUP BY ip
"""

SUSPICIOUS_WINDOW_COUNT = _BASE + """
SELECT count(*) AS suspicious_count FROM suspicious
"""

CLIENT_SUMMARY = _BASE + """
SELECT t.ip, t.records, t.late_records, t.fraud_alerts,
       coalesce(w.suspicious_windows, 0) AS suspicious_windows, w.max_window_requests,
       t.first_seen, t.last_seen
FROM (SELECT ip, count(*) AS records, count(*) FILTER (WHERE is_late) AS late_records,
             count(*) FILTER (WHERE is_fraud) AS fraud_alerts,
             min(ts) AS first_seen, max(ts) AS last_seen
      FROM late GROUP BY ip) t
LEFT JOIN (SELECT ip, count(*) FILTER (WHERE requests > 5) AS suspicious_windows,
                  max(requests) AS max_window_requests
           FROM counts GROUP BY ip) w ON t.ip = w.ip
"""

CUMULATIVE_RECORDS = _BASE + """
SELECT "partition", "offset", ts,
       printf('%02d:%02d:%02d.%03d', ((epoch_us(ts) // 1000) % 86400000) // 3600000,
              ((epoch_us(ts) // 1000) % 3600000) // 60000, ((epoch_us(ts) // 1000) % 60000) // 1000,
              (epoch_us(ts) // 1000) % 1000) AS "time",
       row_number() OVER (ORDER BY ts, "partition", "offset", topic) AS "count"
FROM records
"""

RECORDS_PER_MINUTE = _BASE + """
SELECT minute, records, CAST(sum(records) OVER (ORDER BY minute) AS BIGINT) AS cumulative
FROM (SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) - epoch_us(ts) % 60000000) AS minute,
             count(*) AS records
      FROM records GROUP BY 1)
"""

DAILY_TOTALS = _BASE + """
SELECT d.day, d.total_logs, d.fraud_count,
       CAST(d.fraud_count AS DOUBLE) / CAST(d.total_logs AS DOUBLE) * 100 AS fraud_rate,
       coalesce(s.n, 0) AS suspicious_windows
FROM (SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day,
             count(*) AS total_logs, count(*) FILTER (WHERE is_fraud) AS fraud_count
      FROM flagged GROUP BY 1) d
LEFT JOIN (SELECT DATE '1970-01-01' + CAST(epoch_us(window_start) // 86400000000 AS INTEGER) AS day,
                  count(*) AS n
           FROM suspicious GROUP BY 1) s ON d.day = s.day
"""

SNAPSHOT = _BASE + f"""
, fraud_top AS (
  SELECT ip, count(*) AS "count" FROM flagged WHERE is_fraud GROUP BY ip
  ORDER BY "count" DESC, ip LIMIT 20
), suspicious_top AS (
  SELECT ip, count(*) AS "count" FROM suspicious GROUP BY ip
  ORDER BY "count" DESC, ip LIMIT 20
), hourly AS (
  SELECT hour, sum(n) OVER (ORDER BY hour) AS cumulative
  FROM (SELECT epoch_us(ts) // 3600000000 AS hour, count(*) AS n FROM records GROUP BY 1)
)
SELECT t.total_logs, t.fraud_count,
       (SELECT count(*) FROM suspicious) AS suspicious_count,
       t.fraud_rate, {_RATE_TEXT.format(x="t.fraud_rate")} AS fraud_rate_text,
       coalesce((SELECT list({{'ip': ip, 'count': "count"}} ORDER BY "count" DESC, ip)
                 FROM fraud_top), []) AS top_fraud_ips,
       coalesce((SELECT list({{'ip': ip, 'count': "count"}} ORDER BY "count" DESC, ip)
                 FROM suspicious_top), []) AS top_suspicious_ips,
       coalesce((SELECT list({{'time': strftime(make_timestamp(hour * 3600000000), '%Y-%m-%d %H:00'),
                              'count': CAST(cumulative AS BIGINT)}} ORDER BY hour)
                 FROM hourly), []) AS activity,
       coalesce((SELECT list({{'time': "time", 'type': "type", 'ip': ip, 'details': details}}
                             ORDER BY position)
                 FROM recent), []) AS alerts
FROM totals t
"""

LINES_TO_PUBLISH = """
SELECT DISTINCT l.path, l.line_no, CAST(NULL AS VARCHAR) AS "key", l."value"
FROM log_file_lines l
JOIN (SELECT path, max(file_modified_at) AS m FROM log_file_lines GROUP BY path) latest
  ON l.path = latest.path AND l.file_modified_at = latest.m
"""

FILE_CHECKS = r"""
WITH counted AS (""" + LINES_TO_PUBLISH + r"""), checked AS (
  SELECT path,
         NOT regexp_matches("value", '[^\x00-\x20]') AS empty_line,
         regexp_matches("value", '[^\x00-\x20]')
           AND NOT regexp_matches(split_part("value", ' ', 1), '[^\x00-\x20]') AS invalid_line,
         regexp_matches("value", '[^\x00-\x20]')
           AND regexp_matches(split_part("value", ' ', 1), '[^\x00-\x20]')
           AND split_part(split_part("value", ' ', 1), '.', 1)
               IN ('10', '11', '12', '13', '14', '15', '16', '91',
                   '92', '112', '126', '163', '194', '198', '212', '224') AS fraud_line
  FROM counted)
SELECT path, count(*) AS lines, count(*) FILTER (WHERE empty_line) AS empty_lines,
       count(*) FILTER (WHERE invalid_line) AS invalid_lines,
       count(*) FILTER (WHERE fraud_line) AS fraud_lines
FROM checked GROUP BY path
"""

DISTINCT_LANDING_LINES = """
SELECT DISTINCT path, file_modified_at, line_no, CAST(NULL AS VARCHAR) AS "key", "value"
FROM log_file_lines
"""

# Parsed access-log lines, without ill-formed bytes in their texts.
PARSED_LINES = _BASE + r"""
, matched AS (
  SELECT *, regexp_extract("value", '^([^" ]+) [^" ]+ [^" ]+ \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9] [+-][0-9]{4})\] "([^" ]+) ([^" ]+) ([^" ]+)" ([0-9]{3}) ([0-9]{1,18}|-) "([^"]*)" "([^"]*)"\r?$',
                           ['client', 'time', 'method', 'target', 'protocol', 'status', 'bytes', 'referer', 'agent']) AS p
  FROM keyed
), access_log AS (
  SELECT "partition", "offset", ts, ip, try_strptime(p.time, '%d/%b/%Y:%H:%M:%S %z') AS logged_at,
         p.method AS "method", p.target AS target, p.protocol AS protocol, CAST(p.status AS INTEGER) AS status,
         TRY_CAST(p.bytes AS BIGINT) AS bytes, p.referer AS referer, p.agent AS agent
  FROM matched WHERE p.time <> '' AND try_strptime(p.time, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL)
SELECT * FROM access_log
"""

INCIDENTS = _BASE + """
, starts AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) <= INTERVAL 5 MINUTE AS continues FROM alerts
), numbered AS (
  SELECT *, count(*) FILTER (WHERE continues IS NOT TRUE)
              OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS incident FROM starts)
SELECT ip, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) FILTER (WHERE "type" = 'FRAUD') AS fraud_alerts,
       count(*) FILTER (WHERE "type" = 'SUSPICIOUS') AS suspicious_alerts,
       max(requests) AS peak_requests
FROM numbered GROUP BY ip, incident
"""

UNLISTED_OCTETS = _BASE + """
SELECT first_octet,
       count(DISTINCT ip) FILTER (WHERE ip IN (SELECT ip FROM suspicious)) AS suspicious_clients,
       (SELECT count(*) FROM suspicious s
        WHERE s.ip IN (SELECT ip FROM flagged g WHERE g.first_octet = f.first_octet)) AS suspicious_windows,
       count(DISTINCT ip) AS clients, count(*) AS records
FROM flagged f
WHERE first_octet IS NOT NULL
  AND first_octet NOT IN (SELECT first_octet FROM octet_blocklist WHERE first_octet IS NOT NULL)
GROUP BY first_octet HAVING count(*) FILTER (WHERE ip IN (SELECT ip FROM suspicious)) > 0
"""

MISSED_RATE_ALERTS = _BASE + """
, all_rows AS (SELECT ip, window_start, count(*) AS requests FROM late GROUP BY ip, window_start)
SELECT a.ip, a.window_start, a.requests, coalesce(c.requests, 0) AS counted_requests,
       'Suspicious IP: ' || a.ip || ' | Requests: ' || a.requests AS message
FROM all_rows a LEFT JOIN counts c ON a.ip = c.ip AND a.window_start = c.window_start
WHERE a.requests > 5 AND coalesce(c.requests, 0) <= 5
"""

SPLIT_BURSTS = _BASE + """
, sizes AS (SELECT ip, window_start, count(*) AS n FROM late GROUP BY ip, window_start
), spans AS (
  SELECT ip, window_start, ts,
         count(*) OVER (PARTITION BY ip ORDER BY epoch_us(ts) RANGE BETWEEN 19999999 PRECEDING AND CURRENT ROW) AS requests
  FROM late)
SELECT s.ip, s.window_start, min(s.ts) AS ts, max(s.requests) AS requests,
       'Suspicious IP: ' || s.ip || ' | Requests: ' || max(s.requests) AS message
FROM spans s JOIN sizes own ON own.ip = s.ip AND own.window_start = s.window_start
LEFT JOIN sizes earlier ON earlier.ip = s.ip AND earlier.window_start = s.window_start - INTERVAL 20 SECOND
WHERE s.requests > 5 AND own.n <= 5 AND coalesce(earlier.n, 0) <= 5
GROUP BY s.ip, s.window_start
"""

REQUESTS_REFUSED_BY_BLOCKS = _BASE + """
, hits AS (
  SELECT ip, ts FROM (
    SELECT ip, ts, row_number() OVER (PARTITION BY ip, window_start ORDER BY ts, "partition", "offset") AS n
    FROM late WHERE NOT is_late)
  WHERE n > 5
), starts AS (
  SELECT ip, count(*) FILTER (WHERE continues IS NOT TRUE) AS blocks
  FROM (SELECT ip, ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) <= INTERVAL 10 MINUTE AS continues FROM hits)
  GROUP BY ip)
SELECT k.ip, count(*) AS requests,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM hits h WHERE h.ip = k.ip AND h.ts < k.ts
                                      AND k.ts <= h.ts + INTERVAL 10 MINUTE)) AS blocked_requests,
       any_value(blocks) AS blocks
FROM keyed k JOIN starts ON starts.ip = k.ip GROUP BY k.ip
"""

MISSING_OFFSETS = _BASE + """
SELECT "partition", "offset" + 1 AS first_offset, next_offset - 1 AS last_offset,
       next_offset - "offset" - 1 AS missing, ts AS ts_before, next_ts AS ts_after
FROM (SELECT *, lead("offset") OVER w AS next_offset, lead(ts) OVER w AS next_ts FROM records
      WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
WHERE next_offset > "offset" + 1
"""

LINES_WITHOUT_RECORDS = _BASE + ", counted_lines AS (" + LINES_TO_PUBLISH + """)
SELECT l."value", l.path, l.n AS "lines", coalesce(r.n, 0) AS records, l.n - coalesce(r.n, 0) AS missing
FROM (SELECT "value", min(path) AS path, count(*) AS n FROM counted_lines GROUP BY "value") l
LEFT JOIN (SELECT "value", count(*) AS n FROM records GROUP BY "value") r ON r."value" = l."value"
WHERE l.n > coalesce(r.n, 0)
"""

# Every client is compared with every entry, bit by bit.
UNMATCHED_BLOCKLIST_CLIENTS = _BASE + r"""
, entries AS (
  SELECT regexp_extract(regexp_replace(first_octet, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                        '^([0-9]+)(?:\.([0-9]+)\.([0-9]+)\.([0-9]+)(?:/([0-9]+))?)?$', ['a', 'b', 'c', 'd', 'p']) AS e
  FROM octet_blocklist
), listed AS (
  SELECT list_transform([e.a, e.b, e.c, e.d], lambda x: coalesce(TRY_CAST(x AS BIGINT), 0)) AS bytes,
         CASE WHEN e.b = '' THEN 8 WHEN e.p = '' THEN 32 ELSE TRY_CAST(e.p AS BIGINT) END AS bits
  FROM entries WHERE e.a <> ''
), clients AS (
  SELECT *, list_transform(string_split(rtrim(ip, ','), '.'), lambda x: TRY_CAST(x AS BIGINT)) AS bytes
  FROM octets WHERE first_octet IS NOT NULL AND regexp_matches(ip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+,?$')
    AND first_octet NOT IN (SELECT first_octet FROM octet_blocklist WHERE first_octet IS NOT NULL))
SELECT "partition", "offset", ts, ip, array_to_string(bytes, '.') AS address, 'Fraud IP: ' || ip AS message
FROM clients c
WHERE list_max(bytes) <= 255 AND EXISTS (
  SELECT 1 FROM listed l WHERE list_max(l.bytes) <= 255 AND l.bits <= 32 AND
    ((c.bytes[1] * 16777216 + c.bytes[2] * 65536 + c.bytes[3] * 256 + c.bytes[4]) >> (32 - l.bits))
    = ((l.bytes[1] * 16777216 + l.bytes[2] * 65536 + l.bytes[3] * 256 + l.bytes[4]) >> (32 - l.bits)))
"""

# Query name -> statement, for every batch query whose result SQL can state.
BY_QUERY = {
    "key_by_ip": DECODED_KEYS,
    "malformed_summary": MALFORMED_COUNTS_BY_REASON,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "flag_fraud": FRAUD_FLAGS,
    "custom_scanner": RESERVED_OCTET_FLAGS,
    "fraud_logs": BLOCKLISTED_RECORDS,
    "blocklist_hits": BLOCKLIST_ENTRY_HITS,
    "fraud_alerts": FRAUD_ALERT_MESSAGES,
    "fraud_octet_counts": FRAUD_HITS_PER_OCTET,
    "fraud_count": FRAUD_LINE_COUNT,
    "total_logs": RECORD_COUNT,
    "fraud_rate": FRAUD_PERCENTAGE,
    "flag_late": LATE_FLAGS,
    "late_row_summary": LATE_ARRIVAL_PER_PARTITION,
    "window_counts": CLIENT_WINDOW_COUNTS,
    "window_counts_all_rows": CLIENT_WINDOW_COUNTS_ALL_ROWS,
    "suspicious_ips": WINDOWS_OVER_THRESHOLD,
    "client_rate_profile": CLIENT_PEAK_RATES,
    "suspicious_alerts": SUSPICIOUS_ALERT_MESSAGES,
    "running_window_counts": RUNNING_REQUESTS,
    "detect_alerts": MERGED_ALERTS,
    "detect_alerts_per_record": MERGED_ALERTS_PER_RECORD,
    "alert_topic_rows": ALERT_TOPIC_RECORDS,
    "alert_feed": ALERT_FEED_ROWS,
    "recent_alerts": LATEST_ALERTS,
    "alerts_per_hour": ALERTS_BY_HOUR,
    "dual_rule_ips": CLIENTS_WITH_BOTH_RULES,
    "late_alert_corrections": MISSED_RATE_ALERTS,
    "split_burst_alerts": SPLIT_BURSTS,
    "blocking_trial": REQUESTS_REFUSED_BY_BLOCKS,
    "missed_blocklist_alerts": UNMATCHED_BLOCKLIST_CLIENTS,
    "landing_gaps": MISSING_OFFSETS,
    "unpublished_log_lines": LINES_WITHOUT_RECORDS,
    "alert_incidents": INCIDENTS,
    "blocklist_candidates": UNLISTED_OCTETS,
    "top_fraud_ips": FRAUD_CLIENT_RANKING,
    "top_suspicious_ips": SUSPICIOUS_CLIENT_RANKING,
    "suspicious_count": SUSPICIOUS_WINDOW_COUNT,
    "ip_alert_summary": CLIENT_SUMMARY,
    "activity_timeline": CUMULATIVE_RECORDS,
    "activity_by_minute": RECORDS_PER_MINUTE,
    "daily_metrics": DAILY_TOTALS,
    "metrics_snapshot": SNAPSHOT,
    "ingest_log_files": LINES_TO_PUBLISH,
    "file_ingest_summary": FILE_CHECKS,
    "stream_window_counts": CLIENT_WINDOW_COUNTS,
    "stream_ingest_log_files": DISTINCT_LANDING_LINES,
}
