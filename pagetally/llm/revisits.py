"""Resolving "not modified" captures of a web crawl to the response they confirm.

A crawler that asks for a page again and hears "304 Not Modified" stores a
revisit without a body. Each revisit is joined to the latest earlier full
response of the same canonical address, the validators of both are compared,
and the headers that a 304 may update are merged over the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetally.llm.tables import kept

#: Headers of a 304 that replace the stored ones; all others describe the body that was not sent.
PERMITTED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "set-cookie", "vary", "warning")


def canonical_url(url: Column) -> Column:
    """Without scheme, default port, fragment and final slash; the host in lower case."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?s)#.*\z", ""), r"(?i)\A[a-z][a-z0-9+.-]*://", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(rest, r"\A[^/?]*", 0), r":(?:80|443)\z", ""))
    return F.concat(host, F.regexp_replace(F.regexp_replace(rest, r"\A[^/?]*", ""), r"/\z", ""))


def lower_keys(headers: Column) -> Column:
    """Headers by lower-case name; the last of a repeated name stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, refers_to, verdict, headers.

    ``captures`` has record_id, url, captured_at, status and headers. Status 304
    is a revisit, 200 to 299 a full response; others are ignored. ``refers_to``
    is the record_id of the latest full response before it (at the same moment,
    the one with the smaller record_id). ``verdict`` is ``confirmed`` if a
    validator that both have (ETag, else Last-Modified) is equal, ``unchecked``
    if they share none, ``changed`` if it differs, and ``missing`` without an
    earlier response; in the last two cases refers_to is null and the headers
    are the revisit's own. Null addresses and times are ``missing``. Repeated
    revisits are each resolved. Other columns are ignored.

    Captures are ordered by address and time over range partitions, so the
    captures of one busy address spread over many tasks; a partition learns from
    one row per earlier partition what its first address had before.
    """
    revisit, full = F.col("status") == 304, F.col("status").between(200, 299)
    order = ["page", "captured_at", "record_id"]
    rows = captures.where(revisit | full).select("record_id", "url", "captured_at", revisit.alias("revisit"), lower_keys(F.col("headers")).alias("headers"), canonical_url(F.col("url")).alias("page"))
    rows = kept(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "captures")
    response = F.when(~F.col("revisit") & F.col("page").isNotNull() & F.col("captured_at").isNotNull(), F.struct("record_id", "headers"))
    rows = rows.withColumn("response", response)

    last = F.max(F.struct("page")).alias("last")
    ends = rows.groupBy("part").agg(last, F.max_by(F.struct("page", "response"), F.when(F.col("response").isNotNull(), F.struct(*order))).alias("end"))
    # A response of an address before the partition's last cannot be continued in the next one.
    ends = ends.select("part", F.when(F.col("end.page") == F.col("last.page"), F.col("end")).alias("end"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("part", F.last("end", ignorenulls=True).over(before).alias("carried"))

    inside = Window.partitionBy("part", "page").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    found = rows.withColumn("found", F.last("response", ignorenulls=True).over(inside)).where("revisit").join(F.broadcast(carried), "part")
    found = found.withColumn("found", F.when(F.col("captured_at").isNotNull(), F.coalesce("found", F.when(F.col("carried.page") == F.col("page"), F.col("carried.response")))))

    def same(name: str) -> Column:
        return F.col("headers")[name] == F.col("found.headers")[name]

    verdict = F.when(F.col("found").isNull(), "missing").when(F.coalesce(same("etag"), same("last-modified"), F.lit(True)), F.when(F.coalesce(same("etag"), same("last-modified")).isNull(), "unchecked").otherwise("confirmed")).otherwise("changed")
    found = found.withColumn("verdict", verdict)
    valid = F.col("verdict").isin("confirmed", "unchecked")
    updates = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED))
    stored = F.map_filter("found.headers", lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    return found.select("record_id", "url", "captured_at", F.when(valid, F.col("found.record_id")).alias("refers_to"), "verdict", F.when(valid, F.map_concat(stored, updates)).otherwise(F.col("headers")).alias("headers"))
