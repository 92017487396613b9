"""Resolution of not-modified revisits in web-archive captures.

A crawler that is told "304 Not Modified" stores a revisit record without a
body.  Each revisit is resolved to the latest earlier full response of the
same canonical URL: its body is taken over if the validators do not disagree,
and its headers are updated with those that a 304 response may carry.

The join is an as-of join without a join: responses and revisits are one
stream, in order of time within each URL, and every revisit looks back to the
last response.  Bodies stay out of it and are attached at the end by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.prefilter import possible_matches

# Headers that a 304 response updates in the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
DAY = 86_400


def canonical_url(url: Column) -> Column:
    """A URL without scheme, `www.`, default port, fragment and final slash; host in lower case, parameters sorted."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^(?i)(https?:)?//(www\d*\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit of `captures` with the response that it stands for.

    `captures` has record_id (unique), url, captured_at (timestamp), status
    (int), headers (map of lower-case names to values) and body.  A capture
    with status 304 is a revisit, one with status 200 a full response; others
    are left out.  Returned per revisit: record_id, url, captured_at,
    response_id, outcome, headers and body.  The outcome is `resolved`;
    `changed` if ETags, or without an ETag on both sides the modification
    dates, disagree; or `missing` if there is no earlier response.  Only
    resolved revisits get a body and merged headers.  A response of the same
    instant counts as earlier, of several the one with the greatest id.
    Captures without URL or time are never matched.
    """
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", "status", "headers",
        canonical_url(F.col("url")).alias("_site"),
        F.floor(F.unix_seconds("captured_at") / DAY).alias("_day"),
    )
    response = F.when(
        (F.col("status") == 200) & F.col("_site").isNotNull() & F.col("captured_at").isNotNull(),
        F.struct("captured_at", "record_id"),
    )
    # a busy URL is spread over its days; each day starts from the last response of the days before
    daily = rows.groupBy("_site", "_day").agg(F.max(response).alias("_last"))
    days = Window.partitionBy("_site").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = daily.select("_site", "_day", F.max("_last").over(days).alias("_before"))
    within = Window.partitionBy("_site", "_day").orderBy("captured_at", "status", "record_id")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = rows.withColumn("_today", F.last(response, ignorenulls=True).over(running)).where("status = 304")
    matched = seen.join(before, ["_site", "_day"], "left").select(
        "record_id", "url", "captured_at", F.col("headers").alias("new"),
        F.coalesce("_today", "_before")["record_id"].alias("response_id"),
    )
    full = captures.where("status = 200").select(F.col("record_id").alias("response_id"), F.col("headers").alias("old"), "body")
    # most responses of an archive are never revisited; their bodies stay out of the shuffle
    joined = matched.join(possible_matches(full, matched, "response_id"), "response_id", "left")

    def disagree(name: str) -> Column:
        return F.col("new")[name] != F.col("old")[name]

    changed = F.coalesce(disagree("etag"), disagree("last-modified"), F.lit(False))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    none = F.create_map().cast("map<string,string>")
    old, new = F.coalesce("old", none), F.coalesce("new", none)
    update = F.map_filter(new, lambda k, v: k.isin(*UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(update, k)), update)
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "response_id", "outcome",
        F.when(resolved, merged).alias("headers"), F.when(resolved, F.col("body")).alias("body"),
    )
