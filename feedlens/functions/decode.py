"""Decoding raw wire lines into typed records, and encoding them back.

Every decoder is a set of built-in column expressions (``split``, ``rlike``,
``regexp_extract``, ``from_json``, ``try_cast``, ``try_to_timestamp``) so it
runs inside whole-stage code generation, never in Python. Each returns the
parsed columns plus a boolean ``valid`` column; ``split_valid`` turns that into
a typed table and a rejects table with the original text.

Times on the wire are ``yyyy-MM-dd HH:mm:ss`` with an optional ``.`` and one to
six fraction digits, always UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from feedlens import schemas

# Wire time: date, space, time, then an optional fraction of 1 to 6 digits.
TIME_PATTERN = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Times are always written with six fraction digits.
TIME_OUT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Access-log line: ip - [time] "path" status bytes "agent", separated by runs of
# spaces or tabs, found anywhere in the line (leftmost match); the agent runs to
# the last quote of the line.
LOG_PATH_ANY = r'/[^ \t"]*'
LOG_PATH_STRICT = r"/[/.a-zA-Z0-9-]+"
LOG_PATTERN = (r'(?s)(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})[ \t]+-[ \t]+\[(' + TIME_PATTERN
               + r')\][ \t]+"(<PATH>)"[ \t]+(\d{3})[ \t]+(\d+)[ \t]+"(.*)"')

INT_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"


def _whole(pattern: str) -> str:
    return r"\A(?:" + pattern + r")\z"


def parse_time(text: Column) -> Column:
    """The wire time as a UTC timestamp, or null when ``text`` is not one."""
    return F.when(text.rlike(_whole(TIME_PATTERN)),
                  F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def format_time(ts: Column) -> Column:
    return F.date_format(ts, TIME_OUT_FORMAT)


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def split_valid(parsed: DataFrame, valid_cols: list, reject_cols: list,
                flag: str = "valid") -> tuple[DataFrame, DataFrame]:
    """Split a parsed table into (typed rows, rejected rows) by its ``flag`` column."""
    good = parsed.where(F.col(flag)).select(*valid_cols)
    bad = parsed.where(~F.col(flag)).select(*reject_cols)
    return good, bad


# --- event lines: "time;event[;ignored...]" ---------------------------------

def event_fields(value: Column) -> dict[str, Column]:
    parts = F.split(value, ";", -1)
    event_time = parse_time(F.get(parts, 0))
    return {
        "event_time": event_time,
        "event": F.get(parts, 1),
        "valid": _flag((F.size(parts) >= 2) & event_time.isNotNull()),
    }


def parse_events(lines: DataFrame, value_col: str = "value") -> DataFrame:
    fields = event_fields(F.col(value_col))
    return lines.select("*", *[c.alias(n) for n, c in fields.items()])


def decode_events(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(feed, arrived_at, event_time, event)`` and rejects ``(feed, arrived_at, value)``."""
    return split_valid(parse_events(lines),
                       ["feed", "arrived_at", "event_time", "event"],
                       ["feed", "arrived_at", "value"])


def encode_event(event_time: Column, event: Column) -> Column:
    """The wire line of an event: six-digit time, ``;``, event."""
    return F.concat(format_time(event_time), F.lit(";"), event)


# --- access-log lines --------------------------------------------------------

def log_pattern(strict_paths: bool = False) -> str:
    return LOG_PATTERN.replace("<PATH>", LOG_PATH_STRICT if strict_paths else LOG_PATH_ANY)


def request_fields(value: Column, strict_paths: bool = False) -> dict[str, Column]:
    pattern = log_pattern(strict_paths)

    def group(i):
        return F.regexp_extract(value, pattern, i)

    event_time = F.try_to_timestamp(group(2), F.lit(TIME_FORMAT))
    status = group(4).try_cast("int")
    bytes_sent = group(5).try_cast("bigint")
    matched = value.rlike(pattern)
    return {
        "ip": group(1), "event_time": event_time, "path": group(3),
        "status": status, "bytes_sent": bytes_sent, "agent": group(6),
        "valid": _flag(matched & event_time.isNotNull() & status.isNotNull()
                       & bytes_sent.isNotNull()),
    }


REQUEST_COLS = ["ip", "event_time", "path", "status", "bytes_sent", "agent"]


def parse_requests(lines: DataFrame, strict_paths: bool = False,
                   value_col: str = "value") -> DataFrame:
    fields = request_fields(F.col(value_col), strict_paths)
    return lines.select("*", *[c.alias(n) for n, c in fields.items()])


def decode_requests(lines: DataFrame, strict_paths: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed requests ``(feed, arrived_at, ip, event_time, path, status, bytes_sent,
    agent)`` and rejects ``(feed, arrived_at, value)``."""
    return split_valid(parse_requests(lines, strict_paths),
                       ["feed", "arrived_at", *REQUEST_COLS],
                       ["feed", "arrived_at", "value"])


def request_struct() -> Column:
    return F.struct(*[F.col(c) for c in REQUEST_COLS])


def encode_request() -> Column:
    """The log line of a typed request, single-spaced, time with six digits."""
    return F.concat(F.col("ip"), F.lit(" - ["), format_time(F.col("event_time")),
                    F.lit('] "'), F.col("path"), F.lit('" '), F.col("status").cast("string"),
                    F.lit(" "), F.col("bytes_sent").cast("string"), F.lit(' "'),
                    F.col("agent"), F.lit('"'))


# Rejected log lines are classified by the longest prefix of the log pattern,
# cut after each field in order, that they still contain.
def _stage_prefixes(strict_paths: bool) -> list[tuple[str, str]]:
    full = log_pattern(strict_paths)
    ip = r"(?s)(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})[ \t]+-[ \t]+\["
    tm = ip + r"(" + TIME_PATTERN + r")\]"
    path = LOG_PATH_STRICT if strict_paths else LOG_PATH_ANY
    pt = tm + r'[ \t]+"(' + path + r')"'
    st = pt + r"[ \t]+(\d{3})[ \t]+"
    by = st + r"(\d+)"
    return [("address", ip), ("time", tm), ("path", pt), ("status", st), ("bytes", by),
            ("agent", full)]


def request_reject_reason(value: Column, strict_paths: bool = False) -> Column:
    """Why a log line was rejected: the first field whose pattern, read from the
    address onwards, the line does not contain (``address``, ``time``, ``path``,
    ``status``, ``bytes``, ``agent``), or ``value`` when the shape is right but
    the time is not a calendar time or the byte count overflows."""
    reason = F.lit("value")
    for name, prefix in reversed(_stage_prefixes(strict_paths)):
        reason = F.when(~F.coalesce(value.rlike(prefix), F.lit(False)), F.lit(name)) \
            .otherwise(reason)
    return reason


def event_reject_reason(value: Column) -> Column:
    """Why an event line was rejected: ``fields`` (no ``;``), ``time`` (the first
    field is not a wire time) or ``calendar`` (shaped like one but not a real
    time)."""
    parts = F.split(value, ";", -1)
    first = F.get(parts, 0)
    return (F.when(F.coalesce(F.size(parts), F.lit(0)) < 2, "fields")
            .when(~F.coalesce(first.rlike(_whole(TIME_PATTERN)), F.lit(False)), "time")
            .otherwise("calendar"))


# --- JSON envelopes ----------------------------------------------------------

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column, schema: StructType) -> Column:
    """``text`` as a struct when all of it is exactly one JSON object, else null.

    The parser stops at the end of the first value. Wrapping the text as the only
    field of an object and as the only item of an array makes it read the rest.
    """
    field = F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")),
                        StructType([StructField("d", schema)]), STRICT_JSON)["d"]
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), STRICT_JSON)
    return F.when(F.size(items) == 1, field)


def envelope_fields(data: Column) -> dict[str, Column]:
    payload = json_object(data, schemas.ENVELOPE_PAYLOAD)
    line = F.replace(payload["value"], F.lit("\n"), F.lit(""))
    ev = event_fields(line)
    sent_time = parse_time(payload["timestamp"])
    return {
        "event_time": ev["event_time"], "event": ev["event"], "sent_time": sent_time,
        "id": payload["id"],
        "valid": _flag(ev["valid"] & sent_time.isNotNull()),
    }


def parse_envelopes(records: DataFrame, data_col: str = "data") -> DataFrame:
    fields = envelope_fields(F.col(data_col))
    return records.select("*", *[c.alias(n) for n, c in fields.items()])


def decode_envelopes(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed events with send time and record id, and rejects
    ``(shard_id, sequence_number, data)``."""
    return split_valid(parse_envelopes(records),
                       ["shard_id", "sequence_number", "arrived_at", "event_time", "event",
                        "sent_time", "id"],
                       ["shard_id", "sequence_number", "data"])


def encode_envelope(line: Column, sent: Column, record_id: Column) -> Column:
    """A JSON envelope: the event line plus LF, its send time and a record id."""
    return F.to_json(F.struct(F.concat(line, F.lit("\n")).alias("value"),
                              format_time(sent).alias("timestamp"),
                              record_id.alias("id")))


# --- live rating lines: "user:movie:rating[:ignored...]" ---------------------

def rating_fields(value: Column) -> dict[str, Column]:
    parts = F.split(value, ":", -1)
    user, movie, rating = (F.trim(F.get(parts, i)) for i in range(3))
    user_id = F.when(user.rlike(_whole(INT_PATTERN)), user.try_cast("int"))
    movie_id = F.when(movie.rlike(_whole(INT_PATTERN)), movie.try_cast("int"))
    score = F.when(rating.rlike(_whole(DECIMAL_PATTERN)), rating.try_cast("float"))
    return {
        "userId": user_id, "movieId": movie_id, "rating": score,
        "valid": _flag((F.size(parts) >= 3) & user_id.isNotNull() & movie_id.isNotNull()
                       & score.isNotNull()),
    }


def decode_rating_lines(lines: DataFrame, time_col: str | None = "arrived_at"
                        ) -> tuple[DataFrame, DataFrame]:
    """Typed ratings stamped with ``time_col`` (processing time when None) and rejects."""
    stamp = F.col(time_col) if time_col else F.current_timestamp()
    fields = rating_fields(F.col("value"))
    parsed = lines.select("*", *[c.alias(n) for n, c in fields.items()],
                          stamp.alias("rated_at"))
    return split_valid(parsed, ["userId", "movieId", "rating", "rated_at"],
                       [c for c in lines.columns])


def plain_decimal(number: Column) -> Column:
    """A number's shortest text as a plain decimal: no exponent, no zeros at the end."""
    text = number.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*|[-.]", ""), r"(?<=.)0+\z", "")
    power = F.regexp_extract(text, r"E(-?[0-9]+)", 1).try_cast("int")
    large = F.when(F.length(digits) <= power + 1, F.rpad(digits, power + 1, "0")).otherwise(
        F.concat(F.substring(digits, F.lit(1), power + 1), F.lit("."), F.substring(digits, power + 2, F.length(digits))))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return (F.when(power.isNull(), F.regexp_replace(text, r"\.0\z", ""))
            .otherwise(F.concat(sign, F.when(power > 0, large).otherwise(small))))


def encode_rating(user: Column, movie: Column, rating: Column) -> Column:
    return F.concat_ws(":", user.cast("string"), movie.cast("string"), plain_decimal(rating))


# --- rating CSV files --------------------------------------------------------

def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


# A rating CSV line: four comma-separated fields, ids empty or signed digits,
# rating empty or a decimal number, timestamp any text without a comma; one
# trailing CR is not part of the line.
RATING_CSV_LINE = (r"\A(" + INT_PATTERN + r")?,(" + INT_PATTERN + r")?,(" + DECIMAL_PATTERN
                   + r")?,([^,]*?)\r?\z")


def csv_rating_fields(line: Column) -> dict[str, Column]:
    """Whole-line validation of ``userId,movieId,rating,timestamp`` into the
    declared rating schema (``feedlens.schemas.RATING``).

    One anchored pattern checks the shape and yields the four fields: exactly
    four fields; ids empty or a signed integer that fits 32 bits; rating empty
    or a decimal number; timestamp any text. Nothing is trimmed; empty fields
    are null.
    """
    def field(i):
        return F.regexp_extract(line, RATING_CSV_LINE, i)

    def typed(i, name):
        return F.nullif(field(i), F.lit("")).try_cast(schemas.RATING[name].dataType)

    user_text, movie_text = field(1), field(2)
    user_id, movie_id = typed(1, "userId"), typed(2, "movieId")
    return {
        "userId": user_id, "movieId": movie_id,
        "rating": typed(3, "rating"),
        "timestamp": typed(4, "timestamp"),
        "valid": _flag(line.rlike(RATING_CSV_LINE)
                       & ((user_text == "") | user_id.isNotNull())
                       & ((movie_text == "") | movie_id.isNotNull())),
    }
