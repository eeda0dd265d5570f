"""Resolve the not-modified revisits of a web archive.

A crawler that asks for a page it already has gets status 304 without a body, and the archive keeps a revisit
record. To read it as a page, the body and most headers must come from the latest earlier full response of the
same address. That as-of join works in time slots, so no address, however often it was crawled, has to be
sorted in one piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers a 304 answer may carry to renew those of the stored response (RFC 9110, section 15.4.5).
RENEWED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
# Query parameters that track a visitor and do not choose a page.
TRACKING = "utm_[a-z]+|gclid|fbclid|ref"


def canonical_url(url: str | Column) -> Column:
    """One form for addresses of the same page: host in lower case without ``www.`` and default port, no scheme,
    fragment, tracking parameters or final slash, other parameters sorted."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(url, r"^[^:/?]+://[^/?]*([^?]*)", 1), "/+$", "")
    asked = F.filter(F.split(F.regexp_extract(url, r"\?(.*)$", 1), "&"),
                     lambda part: (part != "") & ~part.rlike(f"(?i)^({TRACKING})(=|$)"))
    query = F.array_join(F.array_sort(asked), "&")
    return F.when(host == "", url).otherwise(F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query))
                                                      .otherwise("")))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whatever its name's case; null without one."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def same_validators(old: Column, new: Column) -> Column:
    """Whether a 304 answer's headers speak of the stored response: by entity tag if it names one (weak tags
    equal strong ones), else by modification time, else without a doubt."""
    tag = lambda headers: F.regexp_replace(header(headers, "etag"), "^W/", "")
    changed = header(new, "last-modified")
    return (F.when(tag(new).isNotNull(), tag(new).eqNullSafe(tag(old)))
            .when(changed.isNotNull(), changed.eqNullSafe(header(old, "last-modified"))).otherwise(True))


def merge_headers(old: Column, new: Column) -> Column:
    """The stored headers, with those renewed that a 304 answer may renew."""
    fresh = F.filter(new, lambda h: F.lower(h["name"]).isin(RENEWED))
    names = F.transform(fresh, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(old, lambda h: ~F.array_contains(names, F.lower(h["name"]))), fresh)


def resolve_revisits(records: DataFrame, slot_seconds: int = 3600) -> DataFrame:
    """Each revisit record as the page it stands for.

    ``records`` has record_id, url, captured_at, status, headers (array of name and value) and body; other
    columns are ignored. A record with status 304 is a revisit; one with status 200 and a body is a full
    response. Returns per revisit: record_id, url (canonical), captured_at, outcome, refers_to, headers and body.
    The outcome is ``resolved``, ``changed`` (the latest earlier response has other validators, so its body may
    not be used) or ``missing`` (no earlier response); the last three columns are null unless resolved. Of
    responses at the same instant the largest record_id counts; one at the revisit's own instant is not earlier.
    Records without url or time are never matched. A response stored several times counts once; each revisit record
    gives one row.
    """
    none = F.array().cast("array<struct<name:string,value:string>>")
    known = records.select(
        "record_id", canonical_url("url").alias("url"), "captured_at", F.coalesce("headers", none).alias("headers"),
        (F.col("status") == 304).alias("again"), ((F.col("status") == 200) & F.col("body").isNotNull()).alias("full"))
    known = (known.where(F.col("again") | F.col("full"))
             .withColumn("micros", F.unix_micros("captured_at"))
             .withColumn("slot", F.floor(F.col("micros") / (slot_seconds * 1_000_000))))
    response = F.when(F.col("full") & F.col("micros").isNotNull(), F.struct("micros", "record_id", "headers"))
    earlier = Window.partitionBy("url", "slot").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    within = known.withColumn("near", F.max(response).over(earlier)).where("again")
    slots = known.groupBy("url", "slot").agg(F.max(response).alias("latest"))
    before = Window.partitionBy("url").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("url", "slot", F.last("latest", ignorenulls=True).over(before).alias("far"))
    found = (within.join(slots, ["url", "slot"], "left")
             .withColumn("old", F.when(F.col("url").isNotNull() & F.col("micros").isNotNull(),
                                       F.coalesce("near", "far")))
             .withColumn("outcome", F.when(F.col("old").isNull(), "missing")
                         .when(same_validators(F.col("old.headers"), F.col("headers")), "resolved")
                         .otherwise("changed"))
             .withColumn("old", F.when(F.col("outcome") == "resolved", F.col("old"))))
    bodies = (records.where((F.col("status") == 200) & F.col("body").isNotNull())
              .groupBy(F.col("record_id").alias("refers_to"), F.unix_micros("captured_at").alias("of"))
              .agg(F.min("body").alias("body")))
    return (found.select("record_id", "url", "captured_at", "outcome", F.col("old.record_id").alias("refers_to"),
                         F.col("old.micros").alias("of"),
                         F.when(F.col("old").isNotNull(), merge_headers(F.col("old.headers"), F.col("headers")))
                         .alias("headers"))
            .join(bodies, ["refers_to", "of"], "left")
            .select("record_id", "url", "captured_at", "outcome", "refers_to", "headers", "body"))
