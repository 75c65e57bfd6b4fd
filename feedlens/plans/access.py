"""Batch jobs over the web-server access logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions import decode
from feedlens.operators import relational as rel
from feedlens.operators.quantiles import add_day_summaries, exact_quantiles, period_summaries
from feedlens.operators.sequences import ordered_steps
from feedlens.session import new_run_dir, spread
from feedlens.sources.sinks import export_lines, stored, write_decoded
from feedlens.sources.tables import read_table


def valid_requests(spark: SparkSession, folder: str, strict_paths: bool = False) -> DataFrame:
    return decode.decode_requests(spread(read_table(spark, folder, "access_lines")), strict_paths)[0]


def access_log_decode(spark: SparkSession, folder: str, strict_paths: bool = False,
                      out: str | None = None) -> DataFrame:
    """Typed requests and a rejects table of lines that do not parse, stored in one
    pass below ``out`` (partition ``valid=false`` holds the rejects)."""
    parsed = decode.parse_requests(spread(read_table(spark, folder, "access_lines")), strict_paths)
    out = out or new_run_dir(spark, "access_log_decode") + "/decoded"
    good, _ = write_decoded(parsed, ["feed", "arrived_at", *decode.REQUEST_COLS],
                            ["feed", "arrived_at", "value"], out)
    return good


def access_status_path_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per path and status in each UTC hour of request time."""
    return (valid_requests(spark, folder)
            .groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "path", "status")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes_sent").alias("bytes")))


def access_error_share_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per path and UTC hour of request time: requests, client errors (4xx),
    server errors (5xx) and the share of requests answered with either.

    One partial-then-final aggregate over the decoded requests, so a path
    taking a large share of the traffic adds one partial row per task and hour.
    """
    status = F.col("status")
    per_hour = (valid_requests(spark, folder)
                .groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "path")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(status.between(400, 499)).alias("n_4xx"),
                     F.count_if(status.between(500, 599)).alias("n_5xx")))
    return per_hour.withColumn("error_share",
                               (F.col("n_4xx") + F.col("n_5xx")) / F.col("n"))


def access_top_ips(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses with their request count and bytes.

    Counting is a partial-then-final aggregate, so a crawler sending a large
    share of all lines adds one partial row per task, not a hot shuffle key.
    """
    per_ip = (valid_requests(spark, folder).groupBy("ip")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes_sent").alias("bytes")))
    return rel.global_top_k(per_ip, k, [F.col("n").desc(), F.col("ip").asc()]) \
        .select("rank", "ip", "n", "bytes")


def visits(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each address's requests grouped into visits, which pauses longer than the gap divide.

    Requests are first folded into time slices as wide as the gap. No pause inside a slice
    can divide a visit, so only one row per address and slice is put in order, however many
    requests an address sends. Of several requests at one instant the least path counts.
    """
    gap = gap_minutes * 60_000_000
    time, path = F.unix_micros("event_time"), F.col("path")
    # Digits swapped for their opposites, with an end above them all, sort paths downwards.
    down = F.concat(F.translate(F.hex(path), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
    slices = requests.groupBy("ip", F.floor(time / F.lit(gap)).alias("slice")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes_sent").alias("bytes"),
        F.min(F.struct(time.alias("t"), path)).alias("entry"),
        F.max(F.struct(time.alias("t"), down.alias("down"), path)).alias("exit"))
    order = Window.partitionBy("ip").orderBy("slice")
    starts = F.coalesce(F.col("entry.t") - F.lag("exit.t").over(order) > gap, F.lit(True))
    return (slices.withColumn("starts", starts.cast("int"))
            .withColumn("visit", F.sum("starts").over(order)).groupBy("ip", "visit")
            .agg(F.min("entry").alias("entry"), F.max("exit").alias("exit"),
                 F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
            .select("ip", F.timestamp_micros("entry.t").alias("visit_start"),
                    F.timestamp_micros("exit.t").alias("visit_end"), "n", "bytes",
                    F.col("entry.path").alias("entry_path"), F.col("exit.path").alias("exit_path")))


def access_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each client address with length, traffic, entry page and exit page."""
    return visits(valid_requests(spark, folder))


def access_path_funnel(spark: SparkSession, folder: str, steps: tuple[str, ...] = ("/", "/home", "/login", "/user"),
                       limit_hours: float = 24) -> DataFrame:
    """How far each client address gets along a sequence of pages in time, to see where visitors drop out."""
    return ordered_steps(valid_requests(spark, folder), "ip", "event_time", "path", list(steps), limit_hours * 3600)


def access_period_summaries(spark: SparkSession, folder: str, first: dt.date | None = None,
                            last: dt.date | None = None, store: str | None = None) -> DataFrame:
    """Visitors and typical response sizes over the last day, week and four weeks before each day.

    Stores one summary per day, then answers from those. Later lines are added with
    ``add_day_summaries`` and periods read with ``period_summaries``, without the log.
    """
    store = store or new_run_dir(spark, "access_days")
    add_day_summaries(valid_requests(spark, folder), "event_time", "ip", "bytes_sent", store)
    return period_summaries(spark, store, first, last).withColumnsRenamed({"n": "requests", "distinct": "approx_ips"})


def access_size_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Responses far larger than usual for their path, to find runaway downloads and leaks.

    A response is far larger when it exceeds the third quartile of its path by more than one
    and a half times the distance between the first and the third.
    """
    requests = stored(valid_requests(spark, folder).select("feed", "arrived_at", "ip", "path", "bytes_sent"), "sizes")
    sizes = stored(requests.groupBy("path", "bytes_sent").count(), "size_counts")
    quartiles = exact_quantiles(sizes, "path", "bytes_sent", "count", [25, 75]).select(
        F.col("path").alias("of"), F.col("p25").alias("q1"), F.col("p75").alias("q3"))
    wide = {c: F.col(c).cast("decimal(20,0)") for c in ("bytes_sent", "q1", "q3")}
    far = 2 * (wide["bytes_sent"] - wide["q3"]) > 3 * (wide["q3"] - wide["q1"])
    return requests.join(quartiles, (F.col("path") == F.col("of")) & far).drop("of")


def access_distinct_ips_approx(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct addresses per UTC day and path, with exact requests."""
    return (valid_requests(spark, folder)
            .groupBy(F.to_date("event_time").alias("day"), "path")
            .agg(F.approx_count_distinct("ip", rsd).alias("approx_ips"),
                 F.count(F.lit(1)).alias("requests")))


def access_bytes_quantiles_approx(spark: SparkSession, folder: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of response size per status.

    ``percentile_approx`` keeps a bounded summary per task (relative rank error
    1/accuracy), so no status's values are ever gathered in one place.
    """
    q = F.percentile_approx("bytes_sent", [0.5, 0.95, 0.99], accuracy)
    return (valid_requests(spark, folder).groupBy("status")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("status", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def access_bytes_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min and max of response sizes under four numeric filters, in one pass."""
    b = F.col("bytes_sent")
    filters = {
        "none": F.lit(True),
        "even": rel.is_multiple(b, 2),
        "at_least_1024": b >= 1024,
        "multiple_of_3": rel.is_multiple(b, 3),
    }
    return rel.filtered_stats(valid_requests(spark, folder), "bytes_sent", filters,
                              "n_rows", "min_bytes", "max_bytes")


def access_bytes_squared(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's response size squared, as an exact 64-bit integer."""
    return valid_requests(spark, folder).select(
        "feed", "arrived_at", "bytes_sent",
        rel.square(F.col("bytes_sent")).alias("bytes_squared"))


def access_key_by_column(spark: SparkSession, folder: str, column: str = "path") -> DataFrame:
    """Each request keyed by one of its fields (as text), the whole record beside it."""
    return rel.key_by(valid_requests(spark, folder), column, decode.REQUEST_COLS)


def access_encode_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed requests written back out as log lines in text files, one folder per feed."""
    out = out or new_run_dir(spark, "access_encode_lines") + "/lines"
    lines = valid_requests(spark, folder).select(decode.encode_request().alias("value"), "feed")
    return export_lines(lines, out, ["feed"]).select("feed", F.col("value").alias("line"))


def joined_tally(requests: DataFrame, interval: str = "1 second",
                 time_col: str = "arrived_at") -> DataFrame:
    """The per-path tally that a left join of feed 1 to feeds 2 and 3 within each
    interval produces, computed from counts without building the joined rows.

    For ``a >= 1`` feed-1, ``b`` feed-2 and ``c`` feed-3 requests of one path in
    one interval, the tally adds ``a * max(b,1) * max(c,1) * (2 if b > 0 else 1)``.
    """
    feed = F.col("feed")
    per_window = (requests.groupBy(F.window(time_col, interval).alias("w"), "path")
                  .agg(F.count_if(feed == 1).alias("a"), F.count_if(feed == 2).alias("b"),
                       F.count_if(feed == 3).alias("c"))
                  .where(F.col("a") > 0))
    return (per_window.groupBy("path").agg(F.sum(tally_term()).alias("joined"))
            .where(F.col("joined") > 0))


def tally_term():
    """Rows times sides the legacy join yields for ``a``, ``b``, ``c`` requests of
    feeds 1, 2, 3 in one interval."""
    return (F.col("a") * F.greatest("b", F.lit(1)) * F.greatest("c", F.lit(1))
            * F.when(F.col("b") > 0, 2).otherwise(1))


def access_joined_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy three-feed join tally per path (strict paths, 1-second intervals)."""
    return joined_tally(valid_requests(spark, folder, strict_paths=True))


def _requests_cte(path_class: str) -> str:
    return """
WITH m AS (
  SELECT feed, timezone('UTC', arrived_at) AS arrived_at, value,
    regexp_extract(value, '(?s)(\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3})[ \\t]+-[ \\t]+\\[(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(?:\\.\\d{1,6})?)\\][ \\t]+"(""" + path_class + """)"[ \\t]+(\\d{3})[ \\t]+(\\d+)[ \\t]+"(.*)"',
      ['ip', 'ts', 'path', 'status', 'bytes', 'agent']) AS g,
    regexp_matches(value, '(?s)(\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3})[ \\t]+-[ \\t]+\\[(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(?:\\.\\d{1,6})?)\\][ \\t]+"(""" + path_class + """)"[ \\t]+(\\d{3})[ \\t]+(\\d+)[ \\t]+"(.*)"')
      AS ok
  FROM access_lines
),
requests AS (
  SELECT feed, arrived_at, g.ip AS ip,
         CAST(strptime(g.ts, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP)
           AS event_time,
         g.path AS path, CAST(g.status AS INTEGER) AS status,
         CAST(g.bytes AS BIGINT) AS bytes_sent, g.agent AS agent
  FROM m
  WHERE ok AND try_strptime(g.ts, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
    AND TRY_CAST(g.bytes AS BIGINT) IS NOT NULL
)"""


REQUESTS_CTE = _requests_cte('/[^ \\t"]*')
STRICT_REQUESTS_CTE = _requests_cte("/[/.a-zA-Z0-9-]+")

ACCESS_DECODE_SQL = REQUESTS_CTE + """
SELECT feed, arrived_at, ip, event_time, path, status, bytes_sent, agent FROM requests"""

STATUS_PATH_HOURLY_SQL = REQUESTS_CTE + """
SELECT date_trunc('hour', event_time) AS window_start, path, status,
       COUNT(*) AS n, CAST(SUM(bytes_sent) AS BIGINT) AS bytes
FROM requests GROUP BY ALL"""

ERROR_SHARE_HOURLY_SQL = REQUESTS_CTE + """
SELECT date_trunc('hour', event_time) AS window_start, path, COUNT(*) AS n,
       COUNT(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_4xx,
       COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_5xx,
       COUNT(*) FILTER (WHERE status BETWEEN 400 AND 599) / COUNT(*) AS error_share
FROM requests GROUP BY ALL"""

TOP_IPS_SQL = REQUESTS_CTE + """
SELECT CAST(rk AS INTEGER) AS rank, ip, n, bytes FROM (
  SELECT ip, COUNT(*) AS n, CAST(SUM(bytes_sent) AS BIGINT) AS bytes,
         row_number() OVER (ORDER BY COUNT(*) DESC, ip) AS rk
  FROM requests GROUP BY ip
) WHERE rk <= 10"""

BYTES_FILTERS_SQL = REQUESTS_CTE + """
SELECT 'none' AS filter, COUNT(*) AS n_rows, MIN(bytes_sent) AS min_bytes,
       MAX(bytes_sent) AS max_bytes FROM requests
UNION ALL
SELECT 'even', COUNT(*), MIN(bytes_sent), MAX(bytes_sent) FROM requests WHERE bytes_sent % 2 = 0
UNION ALL
SELECT 'at_least_1024', COUNT(*), MIN(bytes_sent), MAX(bytes_sent) FROM requests
WHERE bytes_sent >= 1024
UNION ALL
SELECT 'multiple_of_3', COUNT(*), MIN(bytes_sent), MAX(bytes_sent) FROM requests
WHERE bytes_sent % 3 = 0"""

BYTES_SQUARED_SQL = REQUESTS_CTE + """
SELECT feed, arrived_at, bytes_sent, bytes_sent * bytes_sent AS bytes_squared FROM requests"""

KEY_BY_PATH_SQL = REQUESTS_CTE + """
SELECT path AS key,
       struct_pack(ip := ip, event_time := event_time, path := path, status := status,
                   bytes_sent := bytes_sent, agent := agent) AS record
FROM requests"""

ACCESS_ENCODE_SQL = REQUESTS_CTE + """
SELECT feed, ip || ' - [' || strftime(event_time, '%Y-%m-%d %H:%M:%S.%f') || '] "' || path
       || '" ' || CAST(status AS VARCHAR) || ' ' || CAST(bytes_sent AS VARCHAR) || ' "'
       || agent || '"' AS line
FROM requests"""

JOINED_COUNTS_SQL = STRICT_REQUESTS_CTE + """,
per_window AS (
  SELECT date_trunc('second', arrived_at) AS w, path,
         COUNT(*) FILTER (WHERE feed = 1) AS a, COUNT(*) FILTER (WHERE feed = 2) AS b,
         COUNT(*) FILTER (WHERE feed = 3) AS c
  FROM requests GROUP BY ALL
)
SELECT path, CAST(SUM(a * greatest(b, 1) * greatest(c, 1)
                      * CASE WHEN b > 0 THEN 2 ELSE 1 END) AS BIGINT) AS joined
FROM per_window WHERE a > 0 GROUP BY path"""


def access_rejects_by_reason(spark: SparkSession, folder: str, strict_paths: bool = False
                             ) -> DataFrame:
    """Rejected log lines per feed and first failing field, with a sample line.

    Only the rejected lines are classified, so the extra pattern checks run on a
    small share of the input.
    """
    parsed = decode.parse_requests(spread(read_table(spark, folder, "access_lines")),
                                   strict_paths)
    rejects = parsed.where(~F.col("valid"))
    return (rejects.groupBy("feed", decode.request_reject_reason(F.col("value"), strict_paths)
                            .alias("reason"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("example")))


REJECTS_BY_REASON_SQL = REQUESTS_CTE + """,
rejected AS (
  SELECT feed, value FROM m
  WHERE NOT (ok AND try_strptime(g.ts, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
             AND TRY_CAST(g.bytes AS BIGINT) IS NOT NULL)
),
stages AS (
  SELECT feed, value,
    regexp_matches(value, '(?s)(\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3})[ \\t]+-[ \\t]+\\[') AS s1,
    regexp_matches(value, '(?s)(\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3})[ \\t]+-[ \\t]+\\[(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(?:\\.\\d{1,6})?)\\]') AS s2,
    regexp_matches(value, '(?s)(\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3})[ \\t]+-[ \\t]+\\[(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(?:\\.\\d{1,6})?)\\][ \\t]+"(/[^ \\t"]*)"') AS s3,
    regexp_matches(value, '(?s)(\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3})[ \\t]+-[ \\t]+\\[(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(?:\\.\\d{1,6})?)\\][ \\t]+"(/[^ \\t"]*)"[ \\t]+(\\d{3})[ \\t]+') AS s4,
    regexp_matches(value, '(?s)(\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3})[ \\t]+-[ \\t]+\\[(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(?:\\.\\d{1,6})?)\\][ \\t]+"(/[^ \\t"]*)"[ \\t]+(\\d{3})[ \\t]+(\\d+)') AS s5,
    ok AS s6
  FROM m WHERE (feed, value) IN (SELECT feed, value FROM rejected)
)
SELECT feed,
       CASE WHEN NOT s1 THEN 'address' WHEN NOT s2 THEN 'time' WHEN NOT s3 THEN 'path'
            WHEN NOT s4 THEN 'status' WHEN NOT s5 THEN 'bytes' WHEN NOT s6 THEN 'agent'
            ELSE 'value' END AS reason,
       COUNT(*) AS n, MIN(value) AS example
FROM stages GROUP BY ALL"""


def access_path_join_summary(spark: SparkSession, folder: str, interval: str = "1 second"
                             ) -> DataFrame:
    """Per UTC hour of arrival and path: the rows the three-feed interval join emits
    (``a * max(b,1) * max(c,1)`` per interval with ``a >= 1`` feed-1 requests) and
    all requests of the path in that hour, to watch the join's growth without
    building it. Two aggregates over counts; no joined row is materialised.
    """
    feed = F.col("feed")
    per_interval = (valid_requests(spark, folder)
                    .groupBy(F.window("arrived_at", interval).alias("w"), "path")
                    .agg(F.count_if(feed == 1).alias("a"), F.count_if(feed == 2).alias("b"),
                         F.count_if(feed == 3).alias("c")))
    rows = F.when(F.col("a") > 0, F.col("a") * F.greatest("b", F.lit(1))
                  * F.greatest("c", F.lit(1))).otherwise(0)
    return (per_interval.groupBy(F.date_trunc("hour", F.col("w.start")).alias("hour"), "path")
            .agg(F.sum(rows).alias("join_rows"),
                 F.sum(F.col("a") + F.col("b") + F.col("c")).alias("requests")))


PATH_JOIN_SUMMARY_SQL = REQUESTS_CTE + """,
per_interval AS (
  SELECT date_trunc('second', arrived_at) AS w, path,
         COUNT(*) FILTER (WHERE feed = 1) AS a, COUNT(*) FILTER (WHERE feed = 2) AS b,
         COUNT(*) FILTER (WHERE feed = 3) AS c
  FROM requests GROUP BY ALL
)
SELECT date_trunc('hour', w) AS hour, path,
       CAST(SUM(CASE WHEN a > 0 THEN a * greatest(b, 1) * greatest(c, 1) ELSE 0 END) AS BIGINT)
         AS join_rows,
       CAST(SUM(a + b + c) AS BIGINT) AS requests
FROM per_interval GROUP BY ALL"""

VISITS_SQL = REQUESTS_CTE + """,
marked AS (
  SELECT *, COALESCE(event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time)
                     > INTERVAL 30 MINUTE, TRUE) AS starts
  FROM requests
),
numbered AS (
  SELECT *, SUM(CAST(starts AS INTEGER)) OVER (PARTITION BY ip ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit
  FROM marked
),
ends AS (
  SELECT *, min(event_time) OVER (PARTITION BY ip, visit) AS s, max(event_time) OVER (PARTITION BY ip, visit) AS e
  FROM numbered
)
SELECT ip, s AS visit_start, e AS visit_end, COUNT(*) AS n, CAST(SUM(bytes_sent) AS BIGINT) AS bytes,
       min(path) FILTER (WHERE event_time = s) AS entry_path,
       min(path) FILTER (WHERE event_time = e) AS exit_path
FROM ends GROUP BY ip, visit, s, e"""

PATH_FUNNEL_SQL = REQUESTS_CTE + """,
r AS (SELECT DISTINCT ip, path, event_time AS t FROM requests),
s1 AS (SELECT ip, t, t AS start FROM r WHERE path = '/'),
s2 AS (SELECT r.ip, r.t, s1.start FROM r ASOF JOIN s1 ON r.ip = s1.ip AND r.t > s1.t WHERE path = '/home'),
s3 AS (SELECT r.ip, r.t, s2.start FROM r ASOF JOIN s2 ON r.ip = s2.ip AND r.t > s2.t WHERE path = '/login'),
s4 AS (SELECT r.ip, r.t, s3.start FROM r ASOF JOIN s3 ON r.ip = s3.ip AND r.t > s3.t WHERE path = '/user'),
runs AS (
  SELECT ip, 1 AS k, t, start FROM s1 UNION ALL SELECT ip, 2, t, start FROM s2
  UNION ALL SELECT ip, 3, t, start FROM s3 UNION ALL SELECT ip, 4, t, start FROM s4
)
SELECT ip, CAST(k AS INTEGER) AS steps_reached, MIN(t) AS reached_at FROM runs WHERE t - start <= INTERVAL 24 HOUR
GROUP BY ip, k QUALIFY k = MAX(k) OVER (PARTITION BY ip)"""

SIZE_OUTLIERS_SQL = REQUESTS_CTE + """,
quartiles AS (
  SELECT path, quantile_disc(bytes_sent, 0.25) AS q1, quantile_disc(bytes_sent, 0.75) AS q3 FROM requests GROUP BY path
)
SELECT feed, arrived_at, ip, path, bytes_sent, q1, q3 FROM requests JOIN quartiles USING (path)
WHERE 2 * (bytes_sent - q3) > 3 * (q3 - q1)"""
