"""Parsers that turn raw log lines and message values into typed columns.

Malformed input gives NULL fields rather than failing the job; callers that
need a quarantine output test the validity columns these helpers expose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.text import as_column

DECIMAL_INTEGER = r"\A[+-]?[0-9]+\z"
DIGITS = r"\A[0-9]+\z"
SPACES_OR_TABS = "[ \t]+"


def decimal_long(col: str | Column) -> Column:
    """The text as a 64-bit integer when it is a plain decimal integer that fits, else NULL."""
    c = as_column(col)
    return F.when(c.rlike(DECIMAL_INTEGER), c.try_cast("long"))


def utc_timestamp(text: str | Column, pattern: str) -> Column:
    """Wall-clock text read as a UTC instant, whatever the session time zone; NULL if unreadable."""
    return F.try_to_timestamp(F.concat(as_column(text), F.lit(" +0000")), F.lit(pattern + " Z"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_column(ts)) / 86400).cast("int"))


def utc_hour_text(ts: str | Column) -> Column:
    """'yyyy-MM-dd HH' of an instant in UTC, whatever the session time zone."""
    secs = F.unix_seconds(as_column(ts))
    hour = F.pmod(F.floor(secs / 3600), F.lit(24)).cast("string")
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "), F.lpad(hour, 2, "0"))


def whitespace_fields(line: str | Column) -> Column:
    """Fields of a line trimmed of spaces and tabs and split on runs of them."""
    trimmed = F.regexp_replace(as_column(line), r"\A[ \t]+|[ \t]+\z", "")
    return F.split(trimmed, SPACES_OR_TABS)


# --- CDN access log -----------------------------------------------------------------

CDN_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"


def cdn_fields(line: str | Column) -> Column:
    """Fields of a line split on single spaces outside double quotes; an empty field is empty text."""
    return F.regexp_extract_all(F.concat(F.lit(" "), as_column(line)), F.lit(r' ((?:[^ "]++|"[^"]*+"?+)*+)'), F.lit(1))


def cdn_field(fields: str | Column, n: int) -> Column:
    """Field ``n`` of :func:`cdn_fields`, without the quotes around it; NULL if the line has too few fields."""
    return F.regexp_replace(F.get(as_column(fields), F.lit(n)), r'\A"([^"]*)"\z', "$1")


def cdn_time(field: str | Column) -> Column:
    """Wall-clock time of ``[dd/MMM/yyyy:HH:mm:ss``; NULL when missing, malformed or impossible."""
    text = F.regexp_replace(as_column(field), r"\A\[", "")
    shaped = text.rlike(r"\A[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(shaped, utc_timestamp(text, CDN_TIME_FORMAT))


# --- HTTP request log ---------------------------------------------------------------

HTTP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def http_time(col: str | Column) -> Column:
    """Timestamp of 'yyyy-MM-dd HH:mm:ss.SSS' text, NULL unless it names a real instant."""
    c = as_column(col)
    shaped = c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z")
    return F.when(shaped, utc_timestamp(c, HTTP_TIME_FORMAT))


def second_time(col: str | Column) -> Column:
    """Timestamp of 'yyyy-MM-dd HH:mm:ss' text, NULL unless it names a real instant."""
    c = as_column(col)
    shaped = c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(shaped, utc_timestamp(c, "yyyy-MM-dd HH:mm:ss"))


# --- Ad request log -----------------------------------------------------------------

URI_PREFIX = "requestURI:/"


def request_resource(uri: str | Column) -> Column:
    """Text after 'requestURI:/' up to the first '?' or the end; NULL without the prefix."""
    u = as_column(uri)
    return F.when(u.startswith(URI_PREFIX), F.regexp_extract(u, r"\ArequestURI:/([^?]*)", 1))


def second_param(uri: str | Column, name: str = "adid") -> Column:
    """Raw value of the second ``name=`` parameter of the query part (split on '&'), or NULL."""
    u = as_column(uri)
    query = F.when(F.instr(u, "?") > 0, F.regexp_extract(u, r"(?s)\A[^?]*\?(.*)\z", 1))
    prefix = f"{name}="
    matching = F.filter(F.split(query, "&"), lambda p: p.startswith(prefix))
    return F.substring(F.get(matching, 1), len(prefix) + 1, 1 << 30)


def ad_request_time(day: str | Column, time: str | Column) -> Column:
    """Timestamp from 'yyyy-MM-dd' and 'HH:mm:ss,SSS', NULL if either is missing or malformed."""
    d, t = as_column(day), as_column(time)
    shaped = d.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & t.rlike(r"\A[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\z")
    return F.when(shaped, utc_timestamp(F.concat_ws(" ", d, t), "yyyy-MM-dd HH:mm:ss,SSS"))


# --- Message values -----------------------------------------------------------------

# Field names of a comma-separated vehicle telemetry message, in message order.
TELEMETRY_FIELDS = (
    "deployNum", "simNum", "transpotNum", "plateNum", "lglat", "speed", "direction", "mileage",
    "timeStr", "oilRemain", "weight", "acc", "locate", "oilWay", "electric",
)


def comma_fields(value: str | Column, names=TELEMETRY_FIELDS) -> list[Column]:
    """Named columns for the first ``len(names)`` comma-separated fields; NULL when absent."""
    parts = F.split(as_column(value), ",", -1)
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]


# The marker wrapped around every field of a marker-log message.
MARKER = "<<<!>>>"


def reformat_marked(value: str | Column, marker: str = MARKER, sep: str = "|") -> Column:
    """Strip trailing commas, split on commas (inner empties kept), delete the marker, join with ``sep``."""
    stripped = F.regexp_replace(as_column(value), ",+\\z", "")
    fields = F.split(stripped, ",", -1)
    cleaned = F.transform(fields, lambda f: F.replace(f, F.lit(marker), F.lit("")))
    return F.array_join(cleaned, sep)


SIGNED_DIGITS = r"\A-?[0-9]+\z"


def strict_long(col: str | Column) -> Column:
    """Optional '-' then digits, nothing else, as a long; NULL otherwise or on overflow."""
    c = as_column(col)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("long"))


def digits_long(col: str | Column) -> Column:
    """Digits and nothing else, as a long; NULL otherwise or on overflow."""
    c = as_column(col)
    return F.when(c.rlike(DIGITS), c.try_cast("long"))


# Midnight that begins the year 10000, in milliseconds since 1970.
YEAR_10000_MS = 253_402_300_800_000


def epoch_date(col: str | Column) -> Column:
    """UTC date of a time in epoch milliseconds written as digits, before the year 10000; NULL otherwise."""
    ms = digits_long(col)
    return F.when(ms < YEAR_10000_MS, F.date_from_unix_date(F.floor(ms / 86_400_000).cast("int")))
