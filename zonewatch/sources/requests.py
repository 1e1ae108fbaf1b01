"""The web API's request log as data: endpoints, path ids, query strings and bodies.

Write requests carry JSON or form-encoded bodies. ``parse_submissions``
turns each body into a map from field name to the field's value as compact
JSON text, so ``12``, ``"12"`` and ``true`` stay distinct; the field helpers
here then read those texts the way the web handlers read request bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.functions.text import leading_int
from zonewatch.sources.tables import distinct_requests

# Bodies above this many UTF-8 bytes are refused.
MAX_BODY_BYTES = 10240


def path_only(path: Column) -> Column:
    """The path without its query string."""
    return F.substring_index(path, "?", 1)


def endpoint(path: Column) -> Column:
    """The path template: each all-digit segment becomes ``{id}``."""
    return F.regexp_replace(path_only(path), r"/[0-9]+(?=/|$)", "/{id}")


def path_segment_id(path: Column, prefix: str, suffix: str = "") -> Column:
    """The all-digit id in ``prefix<id>suffix``, else NULL."""
    pattern = "^" + prefix.replace("/", r"\/") + r"([0-9]+)" + suffix.replace("/", r"\/") + "$"
    digits = F.regexp_extract(path_only(path), pattern, 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def requests_to(api_requests: DataFrame, method: str, path: str) -> DataFrame:
    """Distinct requests with this method and exactly this path (query string ignored).

    The filter runs before deduplication: copies are exact, so only matching
    requests, not the whole log, are shuffled.
    """
    return distinct_requests(
        api_requests.where((F.col("method") == F.lit(method)) & (path_only(F.col("path")) == F.lit(path)))
    )


def rescoring_requests(api_requests: DataFrame) -> DataFrame:
    """Distinct logged rescoring requests: request_id, the path's last part and the zone it names.

    The zone is the leading integer of the part after /api/safety/calculate/,
    NULL when there is none.
    """
    prefix = "/api/safety/calculate/"
    reqs = distinct_requests(
        api_requests.where((F.col("method") == F.lit("POST")) & path_only(F.col("path")).startswith(prefix)).select(
            "request_id", F.substring(path_only(F.col("path")), len(prefix) + 1, 1 << 30).alias("target")
        )
    )
    return reqs.select("request_id", "target", leading_int(F.col("target")).alias("zone_id"))


def query_param(path: Column, name: str) -> Column:
    """First value of a query-string parameter, URL-decoded (+ is a space); '' when absent."""
    query = F.concat(F.lit("&"), F.substring(path, F.instr(path, "?") + F.lit(1), F.length(path)))
    has_query = F.instr(path, "?") > 0
    value = F.when(has_query, F.regexp_extract(query, "&" + name + "=([^&]*)", 1)).otherwise(F.lit(""))
    return F.coalesce(F.try_url_decode(value), value)


def _json_text(value: Column) -> Column:
    """A JSON string literal of a text, escaped by the JSON writer."""
    arr = F.to_json(F.array(value))
    return F.substring(arr, F.lit(2), F.length(arr) - F.lit(2))


def _keep_last(entries: Column) -> Column:
    """Of entries sharing a key keep the last one, so the map never holds a key twice.

    ``entries`` must be a column reference: it is read once per element.
    """
    return F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + F.lit(2), F.greatest(F.size(entries), F.lit(1))),
            lambda later: later["key"] == e["key"],
        ),
    )


def _decode(x: Column) -> Column:
    return F.coalesce(F.try_url_decode(x), x)


def _form_entries(body: Column) -> Column:
    pairs = F.filter(F.split(body, "&"), lambda p: p != F.lit(""))
    return F.transform(
        pairs,
        lambda p: F.struct(
            _decode(F.substring_index(p, "=", 1)).alias("key"),
            _json_text(
                _decode(
                    F.when(
                        F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.lit(1 << 30))
                    ).otherwise(F.lit(""))
                )
            ).alias("value"),
        ),
    )


_EMPTY_ENTRIES = "array<struct<key:string,value:string>>"


def with_fields(requests: DataFrame) -> DataFrame:
    """Add ``status`` and ``fields`` to requests that carry ``body`` and ``content_type``.

    status is ``too_large`` above 10,240 UTF-8 bytes, ``malformed`` when a
    JSON request has a body that is not one JSON object, else ``ok``. fields maps
    each top-level field to its value as compact JSON text (a repeated field
    keeps its last value); form-encoded values become JSON strings; a NULL
    body or another content type gives an empty map; NULL unless ok.

    Each stage is its own column, so the body is parsed once per row.
    """
    ctype = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    staged = requests.withColumn("_is_json", ctype.startswith("application/json")).withColumn(
        "_is_form", ctype.startswith("application/x-www-form-urlencoded")
    )
    # The parser stops after the first value, so the body is put into a list, before an object that it can't
    # contain: only if the list then has these two is the body one JSON object.
    end = F.md5("body")
    listed = F.concat(F.lit("["), F.col("body"), F.lit(',{"'), end, F.lit('":0}]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    staged = staged.withColumn("_listed", F.when(F.col("_is_json"), F.from_json(listed, "array<map<string, variant>>", strict)))
    whole = (F.size("_listed") == F.lit(2)) & F.map_contains_key(F.get("_listed", F.lit(1)), end)
    staged = staged.withColumn("_parsed", F.when(whole, F.get("_listed", F.lit(0))))
    one_object = F.col("_parsed").isNotNull()
    staged = staged.withColumn(
        "status",
        F.when(F.octet_length(F.col("body")) > F.lit(MAX_BODY_BYTES), F.lit("too_large"))
        .when(F.col("_is_json") & F.col("body").isNotNull() & ~F.coalesce(one_object, F.lit(False)), F.lit("malformed"))
        .otherwise(F.lit("ok")),
    )
    empty = F.array().cast(_EMPTY_ENTRIES)
    entries = (
        F.when(F.col("status") != F.lit("ok"), F.lit(None).cast(_EMPTY_ENTRIES))
        .when(F.col("body").isNull(), empty)
        .when(
            F.col("_is_json"),
            F.transform(
                F.map_entries(F.col("_parsed")),
                lambda e: F.struct(e["key"].alias("key"), F.to_json(e["value"]).alias("value")),
            ),
        )
        .when(F.col("_is_form"), _form_entries(F.col("body")))
        .otherwise(empty)
    )
    staged = staged.withColumn("_entries", entries)
    return staged.withColumn("fields", F.map_from_entries(_keep_last(F.col("_entries")))).drop(
        "_is_json", "_is_form", "_listed", "_parsed", "_entries"
    )


def parse_submissions(api_requests: DataFrame) -> DataFrame:
    """One row per distinct POST or PUT request: endpoint, body status and field map."""
    reqs = distinct_requests(api_requests.where(F.col("method").isin("POST", "PUT")))
    return with_fields(reqs).select(
        "request_id", endpoint(F.col("path")).alias("endpoint"), "status", "fields"
    )


def submissions(api_requests: DataFrame, method: str, path: str) -> DataFrame:
    """Distinct requests to one write endpoint with their parse status and field map."""
    return with_fields(requests_to(api_requests, method, path))


def with_raw_fields(subs: DataFrame, names: list[str]) -> DataFrame:
    """Add ``_raw_<name>``: each field's JSON text (NULL when absent), looked up once."""
    for name in names:
        subs = subs.withColumn(f"_raw_{name}", F.element_at(F.col("fields"), F.lit(name)))
    return subs


def raw(name: str) -> Column:
    return F.col(f"_raw_{name}")


# Reading fields ----------------------------------------------------------------


def field(name: str) -> Column:
    """The JSON text of a field, NULL when absent."""
    return F.element_at(F.col("fields"), F.lit(name))


def value_text(json_text: Column) -> Column:
    """A field as text: a JSON string's content, any other value's JSON text."""
    return F.when(
        json_text.startswith('"'), F.try_variant_get(F.try_parse_json(json_text), "$", "string")
    ).otherwise(json_text)


def is_string(json_text: Column) -> Column:
    return F.coalesce(json_text.startswith('"'), F.lit(False))


def is_falsy(json_text: Column) -> Column:
    """Absent, null, false, the number 0 or the empty string."""
    number = F.when(~json_text.startswith('"'), json_text.try_cast("double"))
    return (
        json_text.isNull()
        | json_text.isin("null", "false", '""')
        | F.coalesce(number == F.lit(0.0), F.lit(False))
    )


def json_number_equals(json_text: Column, value: float) -> Column:
    number = F.when(~json_text.startswith('"'), json_text.try_cast("double"))
    return F.coalesce(number == F.lit(value), F.lit(False))
