"""Visitors and visits in web access logs.

All operators take one row per record with ``log_file, line_no, remote_addr,
ts, request`` and what they name besides. A visitor is a client address.

One client, such as a crawler, may send a large part of all records. No step gathers
a client's records: they are first reduced to one row per client and time slot,
of which a client can't have more than the log's time span holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A longer pause than this ends a visit.
VISIT_PAUSE_SECONDS = 30 * 60
SLOT_SECONDS = 60
PEAK_SECONDS = 60


def wall_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 to a wall-clock timestamp, whatever the session's time zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def site_visits(requests: DataFrame, pause: int = VISIT_PAUSE_SECONDS) -> DataFrame:
    """``remote_addr, started_at, ended_at, pv, entry_page, exit_page``: one row per visit.

    A record starts a new visit if it comes more than ``pause`` seconds after the client's
    previous one. Records of one time go by ``log_file`` and ``line_no``. Time is cut into slots as
    long as the pause: within a slot, a client's records always belong to one visit, so each slot is
    reduced to its first and last record and their number. Slots then join up to visits.
    """
    record = F.struct("ts", "log_file", "line_no", "request")
    slot = F.floor(wall_seconds(F.col("ts")) / pause)
    slots = requests.groupBy("remote_addr", slot.alias("slot")).agg(
        F.min(record).alias("first"), F.max(record).alias("last"), F.count(F.lit(1)).alias("pv")
    )
    client = Window.partitionBy("remote_addr").orderBy("slot")
    waited = wall_seconds(F.col("first.ts")) - wall_seconds(F.lag("last.ts").over(client))
    starts = slots.withColumn("starts", F.coalesce(waited > pause, F.lit(True)).cast("int"))
    visits = starts.withColumn("visit", F.sum("starts").over(client)).groupBy("remote_addr", "visit")
    found = visits.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("pv").alias("pv"))
    return found.select(
        "remote_addr",
        F.col("first.ts").alias("started_at"),
        F.col("last.ts").alias("ended_at"),
        "pv",
        F.col("first.request").alias("entry_page"),
        F.col("last.request").alias("exit_page"),
    )


def page_flow(requests: DataFrame, pause: int = VISIT_PAUSE_SECONDS) -> DataFrame:
    """``page, next_page, moves, share``: how often a visit goes on from one page to another.

    ``share`` is the part of the page's records that are followed by ``next_page`` in the same visit. Records are
    put in order within slots of a minute; only the first and last of each slot then meet those of the
    client's other slots.
    """
    order = ["ts", "log_file", "line_no"]
    slots = requests.withColumn("slot", F.floor(wall_seconds(F.col("ts")) / SLOT_SECONDS))
    slot = Window.partitionBy("remote_addr", "slot").orderBy(*order)
    placed = slots.select(
        "remote_addr", *order, "request", F.lead("request").over(slot).alias("next"), (F.row_number().over(slot) == 1).alias("first")
    )
    client = Window.partitionBy("remote_addr").orderBy(*order)
    edges = placed.where("first or next is null").withColumn("after", F.lead(F.struct("ts", "request")).over(client))
    stays = wall_seconds(F.col("after.ts")) - wall_seconds(F.col("ts")) <= pause
    moves = placed.where("next is not null").select("request", "next").union(
        edges.where("next is null").select("request", F.when(stays, F.col("after.request")))
    )
    counted = moves.groupBy(F.col("request").alias("page"), F.col("next").alias("next_page")).agg(F.count(F.lit(1)).alias("moves"))
    views = counted.groupBy("page").agg(F.sum("moves").alias("views"))
    return counted.where("next_page is not null").join(views, "page").select(
        "page", "next_page", "moves", (F.col("moves") / F.col("views")).alias("share")
    )


def daily_visitors(requests: DataFrame) -> DataFrame:
    """``day, pv, visitors, new_visitors``: records, different visitors and those never seen before, for each day."""
    days = requests.groupBy("remote_addr", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    first = F.min("day").over(Window.partitionBy("remote_addr"))
    return days.withColumn("new", (F.col("day") == first).cast("int")).groupBy("day").agg(
        F.sum("n").alias("pv"), F.count(F.lit(1)).alias("visitors"), F.sum("new").alias("new_visitors")
    )


def visitor_retention(requests: DataFrame) -> DataFrame:
    """``first_week, week, visitors, share``: how many who first came in one week were there in each later one.

    Weeks are named by their Monday; ``share`` is out of all visitors of the first week.
    """
    monday = F.date_sub(F.next_day(F.to_date("ts"), "Monday"), 7)
    weeks = requests.select("remote_addr", monday.alias("week")).distinct()
    weeks = weeks.withColumn("first_week", F.min("week").over(Window.partitionBy("remote_addr")))
    counted = weeks.groupBy("first_week", "week").agg(F.count(F.lit(1)).alias("visitors"))
    # One row per pair of weeks is left, and the first week has all its visitors.
    everyone = F.max("visitors").over(Window.partitionBy("first_week"))
    return counted.select("first_week", "week", "visitors", (F.col("visitors") / everyone).alias("share"))


def client_peak_rates(requests: DataFrame, seconds: int = PEAK_SECONDS) -> DataFrame:
    """``remote_addr, requests, peak, peak_at``: each client's records, the most within ``seconds``, and when these began.

    Records are counted by second. A client's seconds are looked at hour by hour, each hour with the
    first seconds of the next one, so that no window is cut.
    """
    second = wall_seconds(F.col("ts"))
    counted = requests.groupBy("remote_addr", "ts", second.alias("second")).agg(F.count(F.lit(1)).alias("n"))
    hour, shared = F.floor(F.col("second") / 3600), F.col("second") % 3600 < seconds - 1
    both = F.when(shared, F.array(hour, hour - 1)).otherwise(F.array(hour))
    hours = counted.withColumn("hour", F.explode(both))
    ahead = Window.partitionBy("remote_addr", "hour").orderBy("second").rangeBetween(0, seconds - 1)
    rates = hours.withColumn("rate", F.sum("n").over(ahead)).where(F.col("hour") == hour)
    best = F.min(F.struct((-F.col("rate")).alias("rate"), "ts"))
    return rates.groupBy("remote_addr").agg(F.sum("n").alias("requests"), best.alias("best")).select(
        "remote_addr", "requests", (-F.col("best.rate")).alias("peak"), F.col("best.ts").alias("peak_at")
    )


def broken_links(requests: DataFrame) -> DataFrame:
    """``request, hits, clients, top_referer, last_at`` for every address in ``requests``, which are those not found.

    Needs ``http_referer`` too. ``top_referer`` is the most frequent one, of equals the first; records without
    one (``"-"``) don't count for it.
    """
    by_client = requests.groupBy("request", "remote_addr").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last"))
    pages = by_client.groupBy("request").agg(
        F.sum("n").alias("hits"), F.count(F.lit(1)).alias("clients"), F.max("last").alias("last_at")
    )
    referers = requests.where(F.col("http_referer") != '"-"').groupBy("request", "http_referer").agg(F.count(F.lit(1)).alias("n"))
    top = referers.groupBy("request").agg(F.min(F.struct((-F.col("n")).alias("n"), "http_referer")).alias("top"))
    return pages.join(top, "request", "left").select(
        "request", "hits", "clients", F.col("top.http_referer").alias("top_referer"), "last_at"
    )
