"""Field extraction from combined-format access log lines.

A line is split at every single space after its trailing spaces are removed,
keeping empty tokens, so a doubled space shifts the later fields. With
zero-based tokens t0, t1, ...: t0 is the client address, t1 the ident field
(kept as ``remote_user``), t3 the bracketed time (its ``[`` dropped), t6 the
request path, t8 the status, t9 the byte count, t10 the quoted referer and
t11 (plus t12 when present) the start of the quoted agent. A line with fewer
than 12 tokens yields no fields. Quotes stay on referer and agent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.numbers import strict_int

MIN_TOKENS = 12

# English three-letter month abbreviations accepted in log times, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# dd/MMM/yyyy:HH:mm:ss with two-digit fields, a four-digit year and nothing else.
LOG_TIME_PATTERN = r"^[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def log_tokens(line: Column) -> Column:
    """Tokens of a log line: trailing spaces removed, split at each space."""
    return F.split(F.rtrim(line), " ", -1)


def token(tokens: Column, pos: int) -> Column:
    return F.get(tokens, pos)


def log_fields(tokens: Column) -> dict[str, Column]:
    """Typed fields of a tokenised line, all null when it is too short."""
    n = F.size(tokens)
    ok = n >= MIN_TOKENS
    status = strict_int(token(tokens, 8), "int")
    agent = F.when(
        n >= MIN_TOKENS + 1, F.concat(token(tokens, 11), F.lit(" "), token(tokens, 12))
    ).otherwise(token(tokens, 11))
    fields = {
        "remote_addr": token(tokens, 0),
        "remote_user": token(tokens, 1),
        "time_local": F.substring(token(tokens, 3), 2, 1 << 30),
        "request": token(tokens, 6),
        "status": status,
        "body_bytes_sent": strict_int(token(tokens, 9), "bigint"),
        "http_referer": token(tokens, 10),
        "http_user_agent": agent,
    }
    out = {name: F.when(ok, col) for name, col in fields.items()}
    out["valid"] = F.coalesce(ok & status.isNotNull() & (status < 400), F.lit(False))
    return out


def log_timestamp(time_local: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a ``dd/MMM/yyyy:HH:mm:ss`` time, else null.

    Parsing is strict: two-digit day, hour, minute and second, a four-digit
    year and a capitalised English month. Impossible values such as day 32,
    hour 24 or second 60 give null rather than rolling over. The zone offset
    is a separate token and is ignored. One pattern match checks the layout;
    the fields are then cut at their fixed positions.
    """

    def part(pos: int, length: int) -> Column:
        return F.substring(time_local, pos, length).try_cast("int")

    month_no = ((F.instr(F.lit("".join(MONTHS)), F.substring(time_local, 4, 3)) + 2) / 3).cast("int")
    hour, minute, second = part(13, 2), part(16, 2), part(19, 2)
    in_range = (hour < 24) & (minute < 60) & (second < 60)
    return F.when(
        time_local.rlike(LOG_TIME_PATTERN) & in_range,
        F.try_make_timestamp_ntz(part(8, 4), month_no, part(1, 2), hour, minute, second),
    )


def hour_key(ts: Column) -> Column:
    """``yyyyMMddHH`` bucket of a wall-clock timestamp, whatever the session's time zone."""
    return F.translate(F.substring(ts.cast("string"), 1, 13), "- ", "")


def referer_domain(referer: Column) -> Column:
    """Domain cut from a quoted referer field.

    Fields shorter than 8 characters stay as they are (``"-"``). Otherwise
    every ``"``, ``http://`` and ``https://`` is removed, and the text is cut
    before its first ``/`` unless that ``/`` is the first character. Port
    and case are kept.
    """
    stripped = F.replace(
        F.replace(F.replace(referer, F.lit('"'), F.lit("")), F.lit("http://"), F.lit("")),
        F.lit("https://"),
        F.lit(""),
    )
    cut = F.when(F.instr(stripped, "/") > 1, F.substring_index(stripped, "/", 1)).otherwise(
        stripped
    )
    return F.when(F.length(referer) < 8, referer).otherwise(cut)
