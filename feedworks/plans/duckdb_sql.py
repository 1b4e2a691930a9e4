"""Independent statements of the batch jobs in DuckDB SQL.

They run over the raw feed tables registered as views under their own names
(``txn_feed``, ``order_feed``, ``customer_log``, ``edit_feed``) and state
the same rules as the Spark plans with a different engine and a different
JSON parser.  The test suite compares each plan with its statement.

DuckDB's JSON reader takes only double quotes, so a single-quoted object (one
without any double quote) has its quotes swapped first.  Word jobs have no
statement here: DuckDB lower-cases letter by letter, without the final-sigma
rule the word jobs follow.
"""

from __future__ import annotations

# Text that parses as exactly one JSON object with no repeated field name, as
# column ``obj`` (null otherwise), next to the envelope columns of ``feed``.
_OBJECTS = """
normalised AS (
    SELECT *, CASE WHEN value NOT LIKE '%"%' THEN replace(value, '''', '"') ELSE value END AS norm
    FROM {feed}
),
parsed AS (
    SELECT *, CASE WHEN json_valid(norm) THEN norm END AS doc FROM normalised
),
objects AS (
    SELECT * EXCLUDE (norm, doc),
           CASE WHEN json_type(doc) = 'OBJECT'
                 AND len(json_keys(doc)) = len(list_distinct(json_keys(doc))) THEN doc END AS obj
    FROM parsed
)"""

# A JSON number, or a string holding a decimal number, as DOUBLE (else null).
_NUMBER = """CASE
    WHEN json_type(obj, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(json_extract_string(obj, '$.{f}') AS DOUBLE)
    WHEN json_type(obj, '$.{f}') = 'VARCHAR'
     AND regexp_full_match(json_extract_string(obj, '$.{f}'), '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
        THEN TRY_CAST(regexp_extract(json_extract_string(obj, '$.{f}'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AS DOUBLE)
END"""

_STRING = "CASE WHEN json_type(obj, '$.{f}') = 'VARCHAR' THEN json_extract_string(obj, '$.{f}') END"

VALID_TRANSACTIONS = f"""
WITH {_OBJECTS.format(feed="txn_feed")},
fields AS (
    SELECT seq, topic_partition, ts, key, value, obj,
           {_STRING.format(f="transactionId")} AS transaction_id,
           {_STRING.format(f="customerId")} AS customer_id,
           {_NUMBER.format(f="amount")} AS amount,
           {_STRING.format(f="channel")} AS channel,
           {_STRING.format(f="city")} AS city
    FROM objects
)
SELECT seq, topic_partition, ts, key, value, obj, transaction_id, customer_id, amount, channel, city
FROM fields
WHERE obj IS NOT NULL AND customer_id IS NOT NULL AND channel IS NOT NULL AND city IS NOT NULL
  AND amount IS NOT NULL AND isfinite(amount)
"""


def _on_valid(body: str) -> str:
    return f"WITH valid AS ({VALID_TRANSACTIONS})\n{body}"


TXN_DECODE = _on_valid(
    "SELECT seq, topic_partition, ts, key, transaction_id, customer_id, amount, channel, city FROM valid"
)

_TIER = "CASE WHEN amount >= 5000 THEN 'high' WHEN amount >= 1000 THEN 'medium' ELSE 'low' END"
_FLAGGED = "amount >= 8000 AND upper(channel) IN ('ONLINE', 'MOBILE')"

TXN_TIERS = _on_valid(f"SELECT seq, {_TIER} AS route, key, value FROM valid")

TXN_BY_CHANNEL = _on_valid("SELECT seq, channel AS channel_key, value FROM valid")

TXN_CITY_TOTALS = _on_valid(
    "SELECT city, count(*) AS order_count, sum(amount) AS total_amount FROM valid GROUP BY city"
)

TXN_CUSTOMER_TOTALS = _on_valid(
    "SELECT customer_id, count(*) AS txn_count, sum(amount) AS total_amount FROM valid GROUP BY customer_id"
)

TXN_CHANNEL_TOTALS = _on_valid(
    "SELECT channel AS channel_key, count(*) AS txn_count, sum(amount) AS total_amount FROM valid GROUP BY channel"
)

TXN_TIER_CITY_COUNTS = _on_valid(
    f"SELECT city, {_TIER} AS route, count(*) AS txn_count, sum(amount) AS total_amount FROM valid GROUP BY 1, 2"
)


def _window(seconds: int) -> str:
    return f"to_timestamp(floor(epoch(ts) / {seconds}) * {seconds})"


TXN_WINDOWS = _on_valid(
    f"""SELECT city, {_window(300)} AS window_start, {_window(300)} + INTERVAL 5 MINUTE AS window_end, count(*) AS count
FROM valid GROUP BY 1, 2"""
)

TXN_HIGH_RISK_WINDOWS = _on_valid(
    f"""SELECT city, {_window(300)} AS window_start, {_window(300)} + INTERVAL 5 MINUTE AS window_end, count(*) AS flagged
FROM valid WHERE {_FLAGGED} GROUP BY 1, 2"""
)

_TXN_CLOCKED = f"""
clocked AS (
    SELECT seq, city, ts, {_window(300)} AS window_start, {_window(300)} + INTERVAL 5 MINUTE AS window_end,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM valid
)"""

TXN_WINDOWS_ON_TIME = _on_valid(
    f""", {_TXN_CLOCKED.strip()}
SELECT city, window_start, window_end, count(*) AS count
FROM clocked WHERE clock IS NULL OR window_end > clock GROUP BY 1, 2, 3"""
)

TXN_LATE_ROWS = _on_valid(
    f""", {_TXN_CLOCKED.strip()}
SELECT seq, city, ts, window_start, clock FROM clocked WHERE window_end <= clock"""
)

TXN_CITY_HISTORY = _on_valid(
    """SELECT seq, city,
       count(*) OVER (PARTITION BY city ORDER BY seq ROWS UNBOUNDED PRECEDING) AS order_count,
       sum(amount) OVER (PARTITION BY city ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total_amount
FROM valid"""
)

TRANSACTION_MONITOR = _on_valid(
    f"""SELECT 'transactions.high' AS topic, seq, key AS out_key FROM valid WHERE amount >= 5000
UNION ALL SELECT 'transactions.medium', seq, key FROM valid WHERE amount >= 1000 AND amount < 5000
UNION ALL SELECT 'transactions.scrutiny', seq, key FROM valid WHERE {_FLAGGED}
UNION ALL SELECT 'transactions.enriched', seq, key FROM valid
UNION ALL SELECT 'transactions.by.channel', seq, channel FROM valid"""
)

# ---------------------------------------------------------------------- orders

VALID_ORDERS = f"""
WITH {_OBJECTS.format(feed="order_feed")},
fields AS (
    SELECT seq, topic_partition, ts, key, value, obj,
           {_STRING.format(f="orderId")} AS order_id,
           CASE WHEN json_type(obj, '$.customerId') IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract_string(obj, '$.customerId') AS BIGINT)
                WHEN json_type(obj, '$.customerId') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(obj, '$.customerId'), '[0-9]+')
                     THEN TRY_CAST(json_extract_string(obj, '$.customerId') AS BIGINT) END AS customer_id,
           {_STRING.format(f="city")} AS city,
           {_NUMBER.format(f="price")} AS price
    FROM objects
)
SELECT * FROM fields
WHERE obj IS NOT NULL AND city IS NOT NULL AND price IS NOT NULL AND isfinite(price)
"""


def _on_orders(body: str) -> str:
    return f"WITH valid AS ({VALID_ORDERS})\n{body}"


ORDER_DECODE = _on_orders("SELECT seq, ts, order_id, customer_id, city, price FROM valid")

ORDER_CITY_TOTALS = _on_orders(
    "SELECT city, count(*) AS order_count, sum(price) AS total_amount FROM valid GROUP BY city"
)

ORDER_CITY_HISTORY = _on_orders(
    """SELECT seq, city,
       count(*) OVER (PARTITION BY city ORDER BY seq ROWS UNBOUNDED PRECEDING) AS order_count,
       sum(price) OVER (PARTITION BY city ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total_amount
FROM valid"""
)

ORDER_OBJECTS = f"WITH {_OBJECTS.format(feed='order_feed')}\nSELECT * FROM objects WHERE obj IS NOT NULL"

ORDER_ROUTES = f"""WITH o AS ({ORDER_OBJECTS}),
priced AS (
    SELECT seq, key, value, json_type(obj, '$.price') AS t, json_extract_string(obj, '$.price') AS p FROM o
),
whole AS (
    SELECT seq, key, value, coalesce(CASE
        WHEN t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(p AS BIGINT)
        WHEN t = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(p AS DOUBLE)) AS BIGINT)
        WHEN t = 'VARCHAR' AND regexp_full_match(p, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
            THEN coalesce(TRY_CAST(regexp_extract(p, '^\\s*([+-]?[0-9]*)', 1) AS BIGINT), 0)
    END, 0) AS price
    FROM priced
)
SELECT seq, CASE WHEN price > 1000 THEN 'high' ELSE 'low' END AS route, key, value FROM whole"""

_ORDER_CITY = (
    "CASE WHEN json_type(obj, '$.city') IN ('NULL') OR json_type(obj, '$.city') IS NULL THEN 'UNKNOWN' "
    "ELSE json_extract_string(obj, '$.city') END"
)

_WINDOW_ROWS = f"""rows AS (
    SELECT seq, ts, {_ORDER_CITY} AS city, {_window(120)} AS window_start,
           {_window(120)} + INTERVAL 2 MINUTE AS window_end
    FROM ({ORDER_OBJECTS})
)"""

ORDER_WINDOWS = f"""WITH {_WINDOW_ROWS}
SELECT city, window_start, window_end, count(*) AS count FROM rows GROUP BY 1, 2, 3"""

_ORDER_CLOCKED = """clocked AS (
    SELECT *, max(ts) OVER ({partition}ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM rows
)"""

ORDER_WINDOWS_ON_TIME = f"""WITH {_WINDOW_ROWS},
{_ORDER_CLOCKED.format(partition="")}
SELECT city, window_start, count(*) AS count,
       strftime(timezone('UTC', window_start), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(timezone('UTC', window_end), '%Y-%m-%d %H:%M:%S') AS end_time
FROM clocked WHERE clock IS NULL OR window_end > clock GROUP BY city, window_start, window_end"""

ORDER_LATE_ROWS = f"""WITH {_WINDOW_ROWS},
{_ORDER_CLOCKED.format(partition="")}
SELECT seq, city, ts, window_start, clock FROM clocked WHERE window_end <= clock"""

ORDER_WINDOWS_CLOCK_PER_CITY = f"""WITH {_WINDOW_ROWS},
{_ORDER_CLOCKED.format(partition="PARTITION BY city ")}
SELECT city, window_start, window_end, count(*) AS count
FROM clocked WHERE clock IS NULL OR window_end > clock GROUP BY 1, 2, 3"""

# ------------------------------------------------------------------- customers

_CUSTOMER_NAME = (
    "CASE WHEN json_type(obj, '$.name') IS NULL OR json_type(obj, '$.name') = 'NULL' THEN '' "
    "ELSE json_extract_string(obj, '$.name') END"
)

CUSTOMER_LATEST = f"""WITH latest AS (
    SELECT key, arg_max_null(seq, seq) AS seq, arg_max_null(ts, seq) AS ts, arg_max_null(value, seq) AS value
    FROM customer_log WHERE key IS NOT NULL GROUP BY key
),
{_OBJECTS.format(feed="latest").strip()}
SELECT key AS customer_key, {_CUSTOMER_NAME} AS name, seq, ts FROM objects WHERE obj IS NOT NULL"""

CUSTOMER_AS_OF = f"""WITH latest AS (
    SELECT key, arg_max_null(seq, (ts, seq)) AS seq, arg_max_null(ts, (ts, seq)) AS ts, arg_max_null(value, (ts, seq)) AS value
    FROM customer_log WHERE key IS NOT NULL AND ts <= TIMESTAMPTZ '2025-03-06 12:00:00+00' GROUP BY key
),
{_OBJECTS.format(feed="latest").strip()}
SELECT key AS customer_key, {_CUSTOMER_NAME} AS name, seq, ts FROM objects WHERE obj IS NOT NULL"""

# ----------------------------------------------------------------------- edits

EDIT_CLASSES = f"""WITH records AS (SELECT DISTINCT seq, value FROM edit_feed),
{_OBJECTS.format(feed="records").strip()}
SELECT seq, CASE
    WHEN obj IS NULL THEN 'error'
    WHEN json_type(obj, '$.bot') IN ('BOOLEAN', 'VARCHAR') AND lower(json_extract_string(obj, '$.bot')) = 'true' THEN 'bot'
    ELSE 'not bot' END AS label
FROM objects"""

EDIT_COUNTS = f"""WITH classes AS ({EDIT_CLASSES})
SELECT label, count(*) AS count FROM classes GROUP BY label"""

EDIT_COUNT_HISTORY = f"""WITH classes AS ({EDIT_CLASSES})
SELECT seq, label, count(*) OVER (PARTITION BY label ORDER BY seq ROWS UNBOUNDED PRECEDING) AS count FROM classes"""

BOT_STATISTICS = f"""WITH counts AS ({EDIT_COUNTS})
SELECT label, count, json_object(label, count)::VARCHAR AS value FROM counts"""

# ------------------------------------------------------------------ quarantines


def _missing(f: str) -> str:
    return f"json_type(doc, '$.{f}') IS NULL OR json_type(doc, '$.{f}') = 'NULL'"


def _string_rule(f: str) -> str:
    return (
        f"WHEN {_missing(f)} THEN '{f} missing or null' "
        f"WHEN json_type(doc, '$.{f}') <> 'VARCHAR' THEN '{f} not a string'"
    )


def _number_rule(f: str) -> str:
    number = _NUMBER.replace("obj", "doc").format(f=f)
    return (
        f"WHEN {_missing(f)} THEN '{f} missing or null' "
        f"WHEN ({number}) IS NULL THEN '{f} not numeric' "
        f"WHEN NOT isfinite({number}) THEN '{f} not finite'"
    )


def _rejects(feed: str, rules: list[str], columns: str) -> str:
    return f"""WITH normalised AS (
    SELECT *, CASE WHEN value NOT LIKE '%"%' THEN replace(value, '''', '"') ELSE value END AS norm FROM {feed}
),
parsed AS (
    SELECT *, CASE WHEN json_valid(norm) AND json_type(norm) = 'OBJECT' THEN norm END AS doc FROM normalised
),
reasons AS (
    SELECT *, CASE
        WHEN value IS NULL THEN 'null value'
        WHEN trim(value) = '' THEN 'empty value'
        WHEN doc IS NULL THEN 'not a JSON object'
        WHEN len(json_keys(doc)) <> len(list_distinct(json_keys(doc))) THEN 'repeated field name'
        {' '.join(rules)}
    END AS reason
    FROM parsed
)
SELECT {columns}, reason FROM reasons WHERE reason IS NOT NULL"""


TXN_REJECTS = _rejects(
    "txn_feed",
    [_string_rule("customerId"), _string_rule("channel"), _string_rule("city"), _number_rule("amount")],
    "seq, topic_partition, ts, key, value",
)

ORDER_REJECTS = _rejects("order_feed", [_string_rule("city"), _number_rule("price")], "seq, ts, key, value")

CUSTOMER_VERSIONS = f"""WITH records AS (SELECT * FROM customer_log WHERE key IS NOT NULL),
{_OBJECTS.format(feed="records").strip()},
ordered AS (
    SELECT key, seq, ts, obj, lead(ts) OVER (PARTITION BY key ORDER BY ts, seq) AS valid_to FROM objects
)
SELECT key AS customer_key, {_CUSTOMER_NAME} AS name, ts AS valid_from, valid_to, seq
FROM ordered WHERE obj IS NOT NULL AND (valid_to IS NULL OR valid_to > ts)"""

TXN_CHANNEL_WINDOWS = _on_valid(
    f"""SELECT channel AS channel_key, {_window(300)} AS window_start, {_window(300)} + INTERVAL 5 MINUTE AS window_end,
       count(*) AS count
FROM valid GROUP BY 1, 2"""
)

# --------------------------------------------------------------------- reports

# Retries of a record differ only in seq.
_REPORTED = """(SELECT min(seq) AS seq, topic_partition, ts, key, value, {fields}
    FROM ({valid}) GROUP BY ALL)"""
_REPORTED_TXNS = _REPORTED.format(valid=VALID_TRANSACTIONS, fields="customer_id, amount, channel, city")
_REPORTED_ORDERS = _REPORTED.format(valid=VALID_ORDERS, fields="price, city")
_REPORT_KEY = "upper(replace(trim(city, ' '), 'ß', 'ss')) AS city, CAST(timezone('UTC', ts) AS DATE) AS day"

CITY_DAILY_REPORT = f"""WITH entries AS (
    SELECT {_REPORT_KEY}, 1 AS t, amount, CAST({_FLAGGED} AS INT) AS flagged, 0 AS o, 0.0 AS price FROM {_REPORTED_TXNS}
    UNION ALL SELECT {_REPORT_KEY}, 0, 0.0, 0, 1, price FROM {_REPORTED_ORDERS}
)
SELECT city, day, sum(t) AS txn_count, sum(amount) AS txn_amount, sum(flagged) AS high_risk_count,
       sum(o) AS order_count, sum(price) AS order_amount
FROM entries GROUP BY 1, 2"""

SCRUTINY_REPORT = f"""WITH txns AS MATERIALIZED (SELECT * FROM {_REPORTED_TXNS})
SELECT t.seq, t.customer_id, t.ts, t.amount, count(o.seq) AS recent_count, coalesce(sum(o.amount), 0) AS recent_amount
FROM (SELECT * FROM txns WHERE {_FLAGGED}) t
LEFT JOIN txns o ON o.customer_id = t.customer_id AND o.seq <> t.seq AND o.ts BETWEEN t.ts - INTERVAL 5 MINUTE AND t.ts
GROUP BY ALL"""

# Every city's five-minute windows beside the usual count of the hour on other days.
TXN_ACTIVITY = f"""WITH partitions AS (
    SELECT arg_min(ts, seq) AS opened, max(ts) AS latest FROM txn_feed GROUP BY topic_partition
),
covered AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, quantile_disc(opened, 0.5)) + INTERVAL 5 MINUTE AS first,
           time_bucket(INTERVAL 5 MINUTE, max(latest)) - INTERVAL 5 MINUTE AS last
    FROM partitions
),
txns AS (SELECT {_REPORT_KEY}, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start FROM {_REPORTED_TXNS}),
windows AS (
    SELECT c.city, w.window_start, count(t.city) AS txn_count
    FROM (SELECT DISTINCT city FROM txns) c
    CROSS JOIN (SELECT unnest(generate_series(first, last, INTERVAL 5 MINUTE)) AS window_start FROM covered) w
    LEFT JOIN txns t ON t.city = c.city AND t.window_start = w.window_start
    GROUP BY ALL
),
usual AS (
    SELECT a.city, a.window_start, a.txn_count, avg(b.txn_count) AS usual_count,
           (a.txn_count - avg(b.txn_count)) / sqrt(greatest(var_samp(b.txn_count), avg(b.txn_count), 1)) AS deviation
    FROM windows a JOIN windows b
      ON b.city = a.city AND hour(b.window_start) = hour(a.window_start)
     AND date_trunc('day', b.window_start) <> date_trunc('day', a.window_start)
    GROUP BY a.city, a.window_start, a.txn_count HAVING count(*) >= 24
)
SELECT city, window_start, window_start + INTERVAL 5 MINUTE AS window_end, txn_count, usual_count, deviation,
       CASE WHEN deviation > 0 THEN 'HIGH' ELSE 'LOW' END AS alert
FROM usual"""
TXN_ANOMALIES = f"SELECT * FROM ({TXN_ACTIVITY}) WHERE abs(deviation) >= 4"

TOPIC_REPLAY_RANGES = f"""WITH records AS (
    {" UNION ALL ".join(
        f"SELECT '{feed}' AS feed, topic_partition, seq, max(ts) AS ts FROM {feed} GROUP BY ALL"
        for feed in ("txn_feed", "order_feed", "customer_log", "edit_feed", "line_feed")
    )}
),
placed AS (
    SELECT *, row_number() OVER line - 1 AS place, CAST(timezone('UTC', max(ts) OVER line) AS DATE) AS day
    FROM records WINDOW line AS (PARTITION BY feed, topic_partition ORDER BY seq ROWS UNBOUNDED PRECEDING)
)
SELECT feed, topic_partition, day, min(place) AS start_offset, max(place) + 1 AS end_offset,
       count(*) FILTER (CAST(timezone('UTC', ts) AS DATE) < day) AS late_records
FROM placed GROUP BY 1, 2, 3"""

DAILY_CLOSING = _on_valid(
    """, arrived AS (
    SELECT city, amount, CAST(timezone('UTC', max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING)) AS DATE) AS closed
    FROM valid
)
SELECT day, city, count(*) AS order_count, sum(amount) AS total_amount
FROM (SELECT DISTINCT closed AS day FROM arrived) JOIN arrived ON closed <= day GROUP BY 1, 2"""
)

_PARTITION_CLOCK = "max(ts) OVER (PARTITION BY topic_partition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_UTC_TEXT = "strftime(timezone('UTC', {0}), '%Y-%m-%d %H:%M:%S')"

PUBLISHED_WINDOWS = f"""WITH txns AS (
    SELECT city, {_window(300)} AS window_start, {_window(300)} + INTERVAL 5 MINUTE AS window_end, {_PARTITION_CLOCK} AS clock
    FROM ({VALID_TRANSACTIONS})
),
orders AS (
    SELECT {_ORDER_CITY} AS city, {_window(120)} AS window_start, {_window(120)} + INTERVAL 2 MINUTE AS window_end,
           {_PARTITION_CLOCK} AS clock
    FROM ({ORDER_OBJECTS})
)
SELECT 'city.transaction.windowed' AS topic, city AS out_key, window_start, count(*) AS count, 'WindowedCount: ' || count(*) AS value
FROM txns WHERE clock IS NULL OR window_end > clock GROUP BY city, window_start
UNION ALL
SELECT 'city.windowed.count', city, window_start, count(*), CAST(json_object('city', city, 'count', count(*),
       'startTime', {_UTC_TEXT.format("window_start")}, 'endTime', {_UTC_TEXT.format("window_end")}) AS VARCHAR)
FROM orders WHERE clock IS NULL OR window_end > clock GROUP BY city, window_start, window_end"""
