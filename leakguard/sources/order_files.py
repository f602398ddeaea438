"""Parse delivered CSV order files (one raw line per row) into typed orders.

The landing table ``order_files`` holds each delivered line as text with its
file name, line number and arrival time. Parsing is done with column
expressions, so it runs inside whole-stage code generation on every executor:

* one trailing carriage return and a leading byte-order mark are dropped;
* line 1 of every file (the header) and empty lines are skipped;
* a line is split on commas outside double quotes; a quoted field loses its
  enclosing quotes and has doubled inner quotes undone; an unquoted ``\\N`` or
  empty field is NULL;
* a row is good when it has exactly ten fields, a non-NULL integer order id, and
  every non-NULL field parses: integer customer id, a real calendar time
  ``YYYY-MM-DD HH:MM:SS``, plain decimals fitting decimal(5,2) / decimal(10,2),
  and text within its declared length.

Bad rows keep their raw line and the first reason they failed, for a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard import schemas

FIELDS = schemas.columns("shop_orders")
# Possessive patterns read a field of any length in one go. A quoted part may hold commas.
_TOKEN = r',((?:"(?:[^"]++|"")*+"|[^,"]++|")*+)'
_QUOTED = r'^"(?:[^"]++|"")*+"\z'
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL2 = r"^[+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2})\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"
# A whole line of well-formed fields: each either quoted (inner quotes doubled) or free of quotes.
_WELL_QUOTED = r'^(?:,(?:"(?:[^"]++|"")*+"|[^",]*+))++\z'


def clean_line(line: Column) -> Column:
    """The line without one trailing CR and without a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r"^\x{FEFF}", "")


def _field(token: Column) -> tuple[Column, Column]:
    """(value, well_formed) of one raw CSV token; a stray quote makes it malformed."""
    quoted = token.rlike(_QUOTED)
    unquoted = F.regexp_replace(F.regexp_extract(token, r'(?s)^"(.*)"\z', 1), '""', '"')
    value = (
        F.when(quoted, unquoted)
        .when((token == "") | (token == "\\N"), F.lit(None).cast("string"))
        .otherwise(token)
    )
    well_formed = quoted | ~token.contains('"')
    return value, well_formed


def _time_value(text: Column) -> Column:
    return F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        F.substring(text, 18, 2).cast("decimal(8,6)"),
    )


def parse_order_lines(order_files: DataFrame) -> DataFrame:
    """Every data line of the deliveries, typed, with ``reason`` NULL for good rows.

    Output columns: file_name, line_no, received_at, line (raw), the ten order
    fields (NULL where unparseable), and reason.
    """
    return classify_lines(order_files).filter(F.col("is_data")).drop("is_data")


def classify_lines(order_files: DataFrame) -> DataFrame:
    """Every delivered line with ``is_data`` (not a header or empty line) and, for data lines,
    the typed fields and ``reason`` (NULL for a good row)."""
    text = clean_line(F.col("line"))
    data = order_files.withColumn("_text", text).withColumn(
        "is_data", (F.col("line_no") != 1) & (F.col("_text") != "")
    )
    data = data.withColumn("_tok", F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(_TOKEN), F.lit(1)))
    raw = {name: _field(F.try_element_at(F.col("_tok"), F.lit(i + 1)))[0] for i, name in enumerate(FIELDS)}
    data = data.select(
        "file_name", "line_no", "received_at", "line", "is_data", "_text",
        *[raw[n].alias(f"_r_{n}") for n in FIELDS],
        F.size("_tok").alias("_n"),
    )
    r = {n: F.col(f"_r_{n}") for n in FIELDS}

    def typed_decimal(col: Column, precision: int) -> Column:
        return F.when(col.rlike(_DECIMAL2), col.try_cast(f"decimal({precision},2)"))

    typed = {
        "order_id": F.when(r["order_id"].rlike(_INTEGER), r["order_id"].try_cast("bigint")),
        "customer_id": F.when(r["customer_id"].rlike(_INTEGER), r["customer_id"].try_cast("bigint")),
        "order_time": F.when(r["order_time"].rlike(_TIME), _time_value(r["order_time"])),
        "payment_method": r["payment_method"],
        "discount_pct": typed_decimal(r["discount_pct"], 5),
        "subtotal_usd": typed_decimal(r["subtotal_usd"], 10),
        "total_usd": typed_decimal(r["total_usd"], 10),
        "country": r["country"],
        "device": r["device"],
        "source": r["source"],
    }
    limits = schemas.TEXT_LIMITS["shop_orders"]
    checks: list[tuple[Column, str]] = [
        (F.col("_n") != len(FIELDS), "field_count"),
        (~F.concat(F.lit(","), "_text").rlike(_WELL_QUOTED), "bad_quoting"),
        (r["order_id"].isNull(), "null_order_id"),
    ]
    for name in ("order_id", "customer_id", "order_time", "discount_pct", "subtotal_usd", "total_usd"):
        checks.append((r[name].isNotNull() & typed[name].isNull(), f"bad_{name}"))
    for name, limit in limits.items():
        checks.append((F.length(r[name]) > limit, f"too_long_{name}"))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return data.select(
        "file_name",
        "line_no",
        "received_at",
        "line",
        "is_data",
        *[typed[n].cast(schemas.ORDERS[n].dataType).alias(n) for n in FIELDS],
        reason.alias("reason"),
    )


def _split_rows(parsed: DataFrame, good: bool, columns: list[str]) -> DataFrame:
    """Rows of ``parsed`` whose ``reason`` is NULL (good) or not (bad), projected to ``columns``.

    The split is a generator over a zero-or-one element array rather than a
    filter: a filter on ``reason`` would be pushed below the parse and inline the
    whole parse into its condition, evaluating it twice in a method too large for
    code generation.
    """
    keep = F.col("reason").isNull() if good else F.col("reason").isNotNull()
    return parsed.select(F.inline(F.when(keep, F.array(F.struct(*[F.col(c) for c in columns])))))


def good_order_rows(parsed: DataFrame) -> DataFrame:
    """Good rows in the output layout: delivery identity, then the ten typed order fields."""
    return _split_rows(parsed, True, ["file_name", "line_no", "received_at", *FIELDS])


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Bad data lines with their raw text and the first reason they failed."""
    return _split_rows(parsed, False, ["file_name", "line_no", "received_at", "line", "reason"])
