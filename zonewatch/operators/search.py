"""Incident search: optional filters, one page of results, match totals, and a whole search log.

A filter applies only when its value is valid: category and status are
upper-cased and must then be in their domain, the zone needs a leading
integer, and the keyword must be non-empty after trimming. The keyword is
matched as ``%KEYWORD%`` against the upper-cased description, with % and _
as wildcards and a backslash taken literally.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.functions import text
from zonewatch.functions.joins import salted_join
from zonewatch.functions.ordering import ascending, descending, slice_of_order
from zonewatch.operators.feeds import INCIDENT_COLUMNS, with_reporter_name
from zonewatch.operators.pieces import count_pieces, held_pieces
from zonewatch.operators.quota import micros_since_epoch
from zonewatch.session import materialize
from zonewatch.sources.requests import path_only, query_param
from zonewatch.sources.tables import distinct_reports, distinct_requests

DEFAULT_LIMIT = 10
MAX_LIMIT = 100
# Page numbers are 32-bit; later pages count as this one.
MAX_PAGE = (1 << 31) - 1
# Keywords and descriptions meet on a piece of text of at most this many characters.
PIECE = 16

PAGE_COLUMNS = [
    "position", "report_id", "category", "description", "status", "upvotes", "created_at",
    "zone_id", "area_name", "reporter",
]


@dataclass(frozen=True)
class SearchRequest:
    """Search parameters as text, the way they arrive in a query string."""

    category: str | None = None
    zone_id: str | None = None
    status: str | None = None
    keyword: str | None = None
    sort: str | None = None
    page: str | None = None
    limit: str | None = None

    def filters(self) -> tuple[str | None, int | None, str | None, str | None]:
        """(category, zone_id, status, keyword) that apply; None where a filter is ignored."""
        cat = self.category.upper() if self.category and self.category.upper() in text.CATEGORIES else None
        status = self.status.upper() if self.status and self.status.upper() in text.STATUSES else None
        zone = text.leading_int_py(self.zone_id)
        kw = (self.keyword or "").strip() or None
        return cat, zone, status, kw

    def page_and_limit(self) -> tuple[int, int]:
        page = text.leading_int_py(self.page) or 1
        limit = text.leading_int_py(self.limit) or DEFAULT_LIMIT
        return min(MAX_PAGE, max(1, page)), min(MAX_LIMIT, max(1, limit))


def search_incidents(incidents: DataFrame, request: SearchRequest) -> DataFrame:
    """Distinct reports matching the request's valid filters, all incident columns."""
    cat, zone, status, kw = request.filters()
    reports = incidents.select(*INCIDENT_COLUMNS)
    if cat is not None:
        reports = reports.where(F.col("category") == F.lit(cat))
    if zone is not None:
        reports = reports.where(F.col("zone_id") == F.lit(zone))
    if status is not None:
        reports = reports.where(F.col("status") == F.lit(status))
    if kw is not None:
        reports = reports.where(F.upper(F.col("description")).like(text.like_pattern_py(kw)))
    return distinct_reports(reports)


def search_order(sort: str | None) -> list[Column]:
    """Result order, as ascending whole numbers: 'upvotes', 'oldest' (in any case) or anything else as latest.

    NULL is the largest value.
    """
    sort = (sort or "").lower()
    created = micros_since_epoch(F.col("created_at"))
    if sort == "upvotes":
        keys = descending(F.col("upvotes")) + descending(created)
    elif sort == "oldest":
        keys = ascending(created)
    else:
        keys = descending(created)
    return [*keys, F.col("report_id")]


def _in_known_zones(incidents: DataFrame, zones: DataFrame, request: SearchRequest) -> DataFrame:
    return salted_join(
        search_incidents(incidents, request), zones.select("zone_id", "area_name"), "zone_id", F.col("report_id"),
        probe=incidents.select("zone_id"),
    )


def search_results(incidents: DataFrame, zones: DataFrame, users: DataFrame, request: SearchRequest) -> DataFrame:
    """All matches in known zones, joined to the zone name, reporter masked as ``reporter``."""
    return with_reporter_name(
        _in_known_zones(incidents, zones, request), users, out="reporter", probe=incidents.select("user_id")
    )


def search_page(incidents: DataFrame, zones: DataFrame, users: DataFrame, request: SearchRequest) -> DataFrame:
    """Positions (page-1)*limit+1 .. page*limit of the results in the requested order.

    Reporters are looked up for the page's own rows, at most ``MAX_LIMIT``.
    """
    page, limit = request.page_and_limit()
    matches = _in_known_zones(incidents, zones, request)
    rows = materialize(slice_of_order(matches, search_order(request.sort), (page - 1) * limit, limit), "search page")
    reporters = users.join(F.broadcast(rows.select("user_id").distinct()), "user_id", "left_semi")
    return with_reporter_name(rows, reporters, out="reporter").select(*PAGE_COLUMNS).orderBy("position")


def search_totals(incidents: DataFrame, request: SearchRequest) -> DataFrame:
    """Matches counted before the zone join, pages at the normalised limit."""
    page, limit = request.page_and_limit()
    total = search_incidents(incidents, request).agg(F.count(F.lit(1)).alias("total_count"))
    return total.select(
        "total_count",
        F.ceil(F.col("total_count") / F.lit(limit)).cast("bigint").alias("total_pages"),
        F.lit(page).cast("int").alias("page"),
        F.lit(limit).cast("int").alias("limit"),
    )


# A whole search log ---------------------------------------------------------------


def _upper_in(value: Column, domain: tuple[str, ...]) -> Column:
    up = F.upper(value)
    return F.when(up.isin(*domain), up)


def logged_searches(api_requests: DataFrame) -> DataFrame:
    """Distinct GET searches with their normalised filters, page and limit."""
    reqs = distinct_requests(
        api_requests.where(
            (F.col("method") == F.lit("GET")) & (path_only(F.col("path")) == F.lit("/api/search/incidents"))
        ).select("request_id", "path")
    )
    p = F.col("path")
    kw = text.trim_space(query_param(p, "keyword"))
    page = F.coalesce(F.nullif(text.leading_int(query_param(p, "page")), F.lit(0)), F.lit(1))
    limit = F.coalesce(F.nullif(text.leading_int(query_param(p, "limit")), F.lit(0)), F.lit(DEFAULT_LIMIT))
    return reqs.select(
        "request_id",
        _upper_in(query_param(p, "category"), text.CATEGORIES).alias("f_category"),
        text.leading_int(query_param(p, "zone_id")).alias("f_zone"),
        _upper_in(query_param(p, "status"), text.STATUSES).alias("f_status"),
        F.when(kw != F.lit(""), kw).alias("f_keyword"),
        F.least(F.lit(MAX_PAGE), F.greatest(F.lit(1), page)).cast("int").alias("page"),
        F.least(F.lit(MAX_LIMIT), F.greatest(F.lit(1), limit)).cast("int").alias("limit"),
    )


_DIMS = ["category", "zone_id", "status"]
#: Bits that say, in ``ignored``, that a search doesn't filter by these.
_BITS = (4, 2, 1)


def _filter_counts(counted: DataFrame) -> DataFrame:
    """Counts for every combination of applied and ignored filters.

    ``counted`` has kw, the three filter columns and n. ``filter`` says which
    search a count answers: its keyword, which filters it ignores (a bit is 1
    where one is ignored), and the values of the others.
    """
    sets = [["kw", *(d for bit, d in zip(_BITS, _DIMS) if not gid & bit)] for gid in range(8)]
    ignored = F.grouping_id("kw", *_DIMS).cast("int")
    cube = counted.groupingSets(sets, "kw", *_DIMS).agg(F.sum("n").alias("n"), ignored.alias("ignored"))
    return cube.select(F.struct("kw", "ignored", *_DIMS).alias("filter"), "n")


def _search_filter() -> Column:
    """The same key for a logged search."""
    ignored = (
        F.col("f_category").isNull().cast("int") * 4
        + F.col("f_zone").isNull().cast("int") * 2
        + F.col("f_status").isNull().cast("int")
    )
    return F.struct(
        F.col("f_keyword").alias("kw"), ignored.alias("ignored"), F.col("f_category").alias("category"),
        F.col("f_zone").alias("zone_id"), F.col("f_status").alias("status"),
    )


def keyword_counts(reports: DataFrame, keywords: DataFrame) -> DataFrame:
    """(filter, n): how many reports' descriptions match each keyword, counted as its searches filter them.

    ``keywords`` has kw and ignored (which filters a search ignores), each pair
    once. A description that matches a keyword holds the first signs of the
    keyword's longest stretch without wildcards. For most keywords that is all
    of it, and the descriptions that hold it are counted at once, by zone only
    where a search for the keyword filters by zone. Long keywords and those with
    wildcards are then matched in full.
    """
    upper = F.upper("kw")
    stretches = F.transform(F.split(upper, "[%_]+"), lambda s: F.struct(F.char_length(s).alias("size"), s.alias("text")))
    piece = F.substring(F.array_max(stretches)["text"], 1, PIECE)
    wanted = keywords.select(
        "kw", "ignored", text.like_pattern(F.col("kw")).alias("_pattern"), piece.alias("piece"), (piece == upper).alias("_whole"),
        (F.col("ignored").bitwiseAND(F.lit(2)) == 0).alias("_zoned"),
    )
    kinds = wanted.select("_whole", "_zoned", F.char_length("piece").alias("size")).distinct().collect()  # 4 * PIECE + 4 rows at most
    described = reports.select("report_id", *_DIMS, F.upper("description").alias("_text"))
    values = [F.when(F.col("ignored").bitwiseAND(F.lit(bit)) == 0, F.col(d)).alias(d) for bit, d in zip(_BITS, _DIMS)]
    counts = _filter_counts(described.select(F.lit(None).cast("string").alias("kw"), *_DIMS, F.lit(0).cast("long").alias("n")).limit(0))
    for whole, zoned in sorted({(k["_whole"], k["_whole"] and k["_zoned"]) for k in kinds}):
        own = wanted.where((F.col("_whole") == whole) & (F.lit(not whole) | (F.col("_zoned") == zoned)))
        sizes = sorted({k["size"] for k in kinds if k["_whole"] == whole and (not whole or k["_zoned"] == zoned)})
        if whole:
            held = count_pieces(described, "_text", own, sizes, _DIMS if zoned else ["category", "status"])
            found = (held if zoned else held.withColumn("zone_id", F.lit(None).cast("long"))).join(own, "piece")
        else:
            held = held_pieces(described, "_text", own, sizes, keep_text=True)
            matched = salted_join(held, own, "piece", F.col("report_id")).where(F.like(F.col("_text"), F.col("_pattern")))
            found = matched.withColumn("n", F.lit(1))
        counts = counts.union(found.groupBy(F.struct("kw", "ignored", *values).alias("filter")).agg(F.sum("n").alias("n")))
    return counts


def answer_search_log(api_requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """Match total and page count of every logged incident search, answered in bulk.

    Reports are counted once for each combination of keyword and filters that
    searches use, and each search looks up its own count. Searches without a
    keyword count all reports. No search scans the reports by itself, and
    filters that many searches share are split across tasks.
    """
    searches = logged_searches(api_requests).withColumn("filter", _search_filter())
    reports = distinct_reports(incidents.select("report_id", "category", "zone_id", "status", "description"))
    keywords = searches.select("filter.kw", "filter.ignored").where("kw is not null").distinct()
    every = distinct_reports(incidents.select("report_id", *_DIMS)).groupBy(*_DIMS).agg(F.count(F.lit(1)).alias("n"))
    counts = _filter_counts(every.select(F.lit(None).cast("string").alias("kw"), *_DIMS, "n")).union(keyword_counts(reports, keywords))
    total = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return salted_join(searches, counts, "filter", F.col("request_id"), "left").select(
        "request_id",
        total.alias("total_count"),
        F.ceil(total / F.col("limit")).cast("bigint").alias("total_pages"),
        "page",
        "limit",
    )
