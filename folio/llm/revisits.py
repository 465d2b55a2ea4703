"""Not-modified revisits of web archives, resolved to the response they stand for.

An archive stores a page once and notes later fetches that the server answered
with "304 Not Modified" as revisits without a body.  A revisit is resolved by
an as-of join: the latest earlier full response under the same canonical URL.
Records are dealt into ranges of (URL, time), so one URL may span many tasks;
each range passes on its last response, and only those are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folio.operators.ranks import ordered_ranges

#: Headers that a 304 answer may not replace: they describe the stored body or one connection.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")
#: Query parameters that only tell where a visitor came from.
TRACKING = "utm_[^=&]*|fbclid|gclid|ref"
ROWS_PER_RANGE = 100_000


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page.

    Scheme, ``www.``, default port, fragment, tracking parameters and the path's
    final slash go; the host is in lower case.  Null stays null.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://(www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), rf"(?<=[?&])({TRACKING})(=[^&]*)?(&|$)", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(rest, r"[?&]+$", ""), r"^([^?]*?)/+(\?|$)", "$1$2"))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that then agree, the last counts."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"]))


def resolve_revisits(records: DataFrame, *, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """One row per revisit: ``(record_id, url, captured_at, response_id, outcome, headers)``.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``status`` (200:
    a full response; 304: a revisit; others are ignored) and ``headers``
    (map<string,string>).  ``response_id`` is the latest full response captured
    before the revisit, or at the same time, under the same canonical URL; of
    several at one time, the one with the largest id.

    The revisit's validators are checked against it: the entity tag if the
    revisit has one, else the modification date.  ``outcome`` is ``resolved``,
    ``unchecked`` (the revisit has no validator), ``changed`` (a validator
    differs or the response lacks it) or ``missing`` (no earlier response).
    ``headers`` are the response's, in lower case, with those of the revisit
    that a 304 answer may replace; they are null where nothing was resolved.

    Rows without a URL or time can't be placed and come out as ``missing`` if
    they are revisits.  Rows given twice are resolved twice.
    """
    lean = records.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", canonical_url(F.col("url")).alias("page"),
        (F.col("status") == 304).alias("revisit"), _lower_keys(F.col("headers")).alias("headers"))
    placed = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    order = ["page", "captured_at", "revisit", "record_id"]
    ranges = max(1, -(-lean.count() // rows_per_range)) * 8
    held = ordered_ranges(lean.where(placed), order, ranges)
    response = F.when(~F.col("revisit"), F.struct("record_id", "headers"))
    seen = Window.partitionBy("_range", "page").orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The last response of every page in every range, and from it the last of all earlier ranges.
    last = held.where(~F.col("revisit")).groupBy("_range", "page").agg(F.max_by(F.struct("record_id", "headers"), "_seq").alias("last"))
    spans = held.select("_range", "page").distinct().join(last, ["_range", "page"], "left")
    earlier = Window.partitionBy("page").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("_range", "page", F.last("last", ignorenulls=True).over(earlier).alias("carried")).where("carried is not null")
    found = held.withColumn("own", F.last(response, ignorenulls=True).over(seen)).where("revisit") \
        .join(carried, ["_range", "page"], "left") \
        .withColumn("response", F.coalesce("own", "carried")).select(*lean.columns, "response")
    lost = lean.where(~placed & F.col("revisit")).withColumn("response", F.lit(None).cast(found.schema["response"].dataType))
    tag, date = ({side: F.col(f"{side}headers")[name] for side in ("", "response.")} for name in ("etag", "last-modified"))
    weak = lambda c: F.regexp_replace(c, "^W/", "")
    outcome = F.when(F.col("response").isNull(), "missing") \
        .when(tag[""].isNotNull(), F.when(weak(tag[""]) == weak(tag["response."]), "resolved").otherwise("changed")) \
        .when(date[""].isNotNull(), F.when(date[""] == date["response."], "resolved").otherwise("changed")) \
        .otherwise("unchecked")
    fresh = F.map_filter("headers", lambda k, v: ~k.isin(*KEPT_HEADERS))
    old = F.map_filter("response.headers", lambda k, v: ~F.map_contains_key(fresh, k))
    return found.union(lost).withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.col("response.record_id").alias("response_id"), "outcome",
        F.when(F.col("outcome").isin("resolved", "unchecked"), F.map_concat(old, fresh)).alias("headers"))
