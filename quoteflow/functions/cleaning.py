"""Strict conversion of raw quote text into typed staging columns.

The feed delivers every field as text.  Each staging column is derived by
one built-in expression, so the whole conversion stays inside whole-stage
code generation:

* in the sentinel columns the exact text ``Null`` means a missing value;
* whole numbers are an optional minus sign and decimal digits that fit in
  32 bits (no separators, no fractions, no spaces);
* check results are exactly ``TRUE`` or ``FALSE``;
* quote times are ``day/month/four-digit-year hour:minute``, with or
  without leading zeros, naming a real calendar minute, without a zone.

A value that is present but does not convert makes the whole row invalid:
the row is kept out of staging and listed in a quarantine instead, with
the names and raw texts of the failing columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.runtime import built_once
from quoteflow.schema import LOAD_TIME, NULL_SENTINEL, STAGING_SPEC, StagedColumn

_INT_PATTERN = r"^-?[0-9]+\z"
_TIME_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}\z"


def without_sentinel(col: Column) -> Column:
    """NULL where the text is exactly ``Null``; other spellings are kept."""
    return F.nullif(col, F.lit(NULL_SENTINEL))


def parse_int(text: Column) -> Column:
    """32-bit integer from decimal digits with an optional minus, else NULL."""
    return F.when(text.rlike(_INT_PATTERN), text.try_cast("int"))


def parse_bool(text: Column) -> Column:
    """True for ``TRUE``, false for ``FALSE``, else NULL."""
    return F.when(text == "TRUE", F.lit(True)).when(text == "FALSE", F.lit(False))


def parse_quote_time(text: Column) -> Column:
    """Zoneless timestamp from ``d/M/yyyy H:m`` text; NULL if it names no real minute.

    The text must have the shape exactly (one- or two-digit day, month, hour
    and minute, four-digit year); the calendar check is the strict
    ``try_to_timestamp`` parser.  The session time zone must be UTC (see
    ``quoteflow.runtime.configure``), so reading the wall-clock value back
    as a zoneless timestamp is exact.
    """
    parsed = F.try_to_timestamp(text, F.lit("d/M/yyyy H:m")).cast("timestamp_ntz")
    return F.when(text.rlike(_TIME_PATTERN), parsed)


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as a zoneless timestamp.

    Computed from the instant's microseconds, so it does not depend on the
    session time zone.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _source(spec: StagedColumn) -> Column:
    col = F.col(spec.raw)
    return without_sentinel(col) if spec.sentinel else col


def _typed(spec: StagedColumn) -> Column:
    src = _source(spec)
    if spec.kind == "int":
        return parse_int(src)
    if spec.kind == "bool":
        return parse_bool(src)
    if spec.kind == "time":
        return parse_quote_time(src)
    return src


def _fails(spec: StagedColumn) -> Column | None:
    """True where a present value does not convert; None for text columns."""
    if spec.kind == "text":
        return None
    return _source(spec).isNotNull() & _typed(spec).isNull()


def staging_projection() -> list[Column]:
    """The 23 typed staging columns, in order, from raw columns."""
    def build() -> list[Column]:
        cols = [_typed(s).alias(s.name) for s in STAGING_SPEC]
        cols.append(utc_wall_clock(F.col(LOAD_TIME)).alias(LOAD_TIME))
        return cols

    return list(built_once("projection", build))


def row_is_invalid() -> Column:
    """True where any present value of the row does not convert."""
    def build() -> Column:
        flags = [f for f in (_fails(s) for s in STAGING_SPEC) if f is not None]
        out = flags[0]
        for f in flags[1:]:
            out = out | f
        return out

    return built_once("invalid", build)


def failing_columns() -> Column:
    """Array of (name, raw) for every column that does not convert, sorted by name."""
    def build() -> Column:
        checked = sorted((s for s in STAGING_SPEC if s.kind != "text"), key=lambda s: s.name)
        entries = [
            F.when(_fails(s), F.struct(F.lit(s.name).alias("name"), F.col(s.raw).alias("raw")))
            for s in checked
        ]
        return F.filter(F.array(*entries), lambda e: e.isNotNull())

    return built_once("failing", build)


def clean_quotes(raw: DataFrame) -> DataFrame:
    """Typed staging rows: every raw row with a quote_ref whose values all convert.

    Repeated rows are all kept; deduplication is left to the models that
    need it, so the key checks can still report repeats.
    """
    return raw.where(F.col("quote_ref").isNotNull() & ~row_is_invalid()).select(
        *staging_projection())


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw quote rows that cannot be typed, with the failing columns and their texts."""
    bad = raw.where(F.col("quote_ref").isNotNull() & row_is_invalid()).select(
        "quote_ref", "customer_ref", LOAD_TIME, failing_columns().alias("_bad"))
    return bad.select(
        "quote_ref", "customer_ref", LOAD_TIME,
        F.transform("_bad", lambda e: e["name"]).alias("bad_columns"),
        F.transform("_bad", lambda e: e["raw"]).alias("raw_values"),
    )
