"""Resolve WARC "server not modified" revisit records to their original content.

A crawler stores no payload for a 304 response. The content comes from the latest earlier full response for the
same URL, provided the cache validators match, and that response's headers are updated from the 304.
Records are matched on metadata only; just the required payloads are shuffled, and only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    floor,
    get,
    last,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    trim,
    unix_seconds,
    when,
    xxhash64,
)

from loanreach.llm.frames import broadcast_if_small
from loanreach.llm.warc import HEADERS
from loanreach.operators.skew import join_lookup
from loanreach.sources.scratch import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 may update on a stored response (RFC 9110, 15.4.5). None describes the stored bytes.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = r"(?i)^(utm_\w+|fbclid|gclid)(=|$)"

# Captures scheme, host, port, path and query. Older archives wrap the URL in angle brackets.
_URL = (
    r"(?is)^<?(https?)://(?:[^/?#]*@)?(?:www\.)?([^/?#:\s>]+|\[[^\]]+\])(:\d*)?"
    r"(/[^?#>]*)?(?:\?([^#>]*))?(?:[#>].*)?$"
)
_SECONDS_PER_BUCKET = 3600


def canonical_url(url: Column) -> Column:
    """Canonicalise an HTTP(S) URL for matching archive records; return null for anything else.

    Lowercases the host and sorts the query parameters. Drops the scheme, user info, ``www.``, default port,
    trailing slash, tracking parameters and fragment.
    """
    scheme, host, port, path, query = (
        regexp_extract(trim(url), _URL, group) for group in range(1, 6)
    )
    is_default_port = (port == ":") | concat(lower(scheme), port).isin(
        "http:80", "https:443"
    )
    query_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    base_url = concat(
        rtrim(lower(host), lit(".")),
        when(is_default_port, "").otherwise(port),
        rtrim(path, lit("/")),
    )
    full_url = concat(base_url, lit("?"), array_join(sort_array(query_params), "&"))
    return when(trim(url).rlike(_URL), regexp_replace(full_url, r"^([^?]*)\?$", "$1"))


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of a header. ``name`` must be lowercase."""
    return get(F.filter(headers, lambda field: lower(field["name"]) == name), 0)[
        "value"
    ]


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert the permitted ``new_headers`` into ``stored_headers``, replacing all stored values of each."""
    updates = F.filter(
        new_headers, lambda field: lower(field["name"]).isin(*PERMITTED_HEADERS)
    )

    def is_replaced(old: Column) -> Column:
        return exists(
            updates, lambda new: lower(new["name"]).eqNullSafe(lower(old["name"]))
        )

    return concat(F.filter(stored_headers, lambda old: ~is_replaced(old)), updates)


def _validators_match(original: Column) -> Column:
    """Check whether a revisit's validators match the original response's; null if they have none in common."""
    stored_headers = original["http_headers"]
    new_headers = col("http_headers")
    etags = [
        regexp_replace(get_header(headers, "etag"), "^W/", "")
        for headers in (stored_headers, new_headers)
    ]
    return least(
        # ETag takes precedence over Last-Modified, as it does on the server.
        coalesce(
            etags[0] == etags[1],
            get_header(stored_headers, "last-modified")
            == get_header(new_headers, "last-modified"),
        ),
        lower(original["payload_digest"]) == lower("payload_digest"),
        original["record_id"] == col("refers_to"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit in the output of ``parse_records``, with its ``url`` and ``outcome``.

    - ``resolved``: the latest strictly earlier complete 200 response shares a validator with the revisit
      (ETag or Last-Modified, payload digest, referenced record id), and none conflicts. Only these rows have
      ``http_headers`` and a ``payload``.
    - ``validator_mismatch`` or ``unverified``: a validator differs, or none can be compared. There is no fallback
      to older responses. As with resolved rows, ``original_id`` and ``original_date`` identify the response.
    - ``no_earlier_response``, ``other_profile``, or ``unusable`` (missing an HTTP(S) URL or a date).

    Ties on response date are broken by the highest record id. Responses are deduplicated, but duplicate revisits
    each produce a row. Empty input returns an empty DataFrame. ``records`` is scanned more than once.
    """
    is_full_response = (
        (col("warc_type") == "response")
        & (col("http_status") == 200)
        & col("fault").isNull()
    )
    is_revisit = col("warc_type") == "revisit"
    # Together with the date, this hash identifies a response even if record ids are missing or duplicated.
    capture_hash = xxhash64("record_id", "target_uri", "payload").alias("capture")
    record_cols = ["warc_date", "record_id", capture_hash, "payload_digest"]
    headers = coalesce("http_headers", array().cast(HEADERS)).alias("http_headers")
    url = canonical_url(col("target_uri")).alias("url")
    projected_df = records.where(is_full_response | is_revisit).select(
        "warc_type", url, "profile", "refers_to", *record_cols, headers
    )
    metadata_df = materialize(projected_df)

    original = col("original")
    is_match = _validators_match(col("original"))
    is_not_modified = coalesce(
        col("profile").contains(NOT_MODIFIED_PROFILE), lit(False)
    )
    outcome = (
        when(~is_not_modified, "other_profile")
        .when(col("url").isNull() | col("warc_date").isNull(), "unusable")
        .when(original.isNull(), "no_earlier_response")
        .when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("unverified")
    )
    is_resolved = col("outcome") == "resolved"
    joined_df = join_lookup(
        metadata_df.where(is_revisit),
        _latest_earlier_responses(metadata_df),
        ["url", "warc_date"],
    )
    outcomes_df = joined_df.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "warc_date",
        "outcome",
        when(is_not_modified, original["record_id"]).alias("original_id"),
        when(is_not_modified, original["warc_date"]).alias("original_date"),
        when(
            is_resolved, merge_headers(original["http_headers"], col("http_headers"))
        ).alias("http_headers"),
        when(is_resolved, original["capture"]).alias("capture"),
    )
    payloads_df = records.where(is_full_response).select(
        col("warc_date").alias("original_date"), capture_hash, "payload"
    )
    return _with_payloads(
        materialize(outcomes_df), payloads_df, metadata_df.where(~is_revisit)
    )


def _latest_earlier_responses(metadata_df: DataFrame) -> DataFrame:
    """Return ``(url, warc_date, original)`` with the latest earlier response for each revisit URL and timestamp.

    Records are first aggregated to one row per timestamp, then windowed by URL and hourly bucket. One row per
    bucket forward-fills the latest response into later buckets, so a heavily crawled URL doesn't skew one task.
    """
    is_revisit = col("warc_type") == "revisit"
    response = when(
        ~is_revisit,
        struct("warc_date", "record_id", "capture", "payload_digest", "http_headers"),
    )
    bucket = floor(unix_seconds("warc_date") / _SECONDS_PER_BUCKET)
    bucketed_df = metadata_df.dropna(subset=["url", "warc_date"]).withColumn(
        "span", bucket
    )

    def get_previous_response(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("response", ignorenulls=True).over(window)

    last_response = F.max(response).alias("response")
    per_bucket_df = bucketed_df.groupBy("url", "span").agg(last_response)
    forward_filled_df = per_bucket_df.select(
        "url", "span", get_previous_response("span", "url").alias("carried")
    )
    per_timestamp_df = bucketed_df.groupBy("url", "span", "warc_date").agg(
        last_response, F.max(is_revisit).alias("revisited")
    )
    within_bucket_df = per_timestamp_df.withColumn(
        "nearby", get_previous_response("warc_date", "url", "span")
    ).where("revisited")
    joined_df = within_bucket_df.join(forward_filled_df, ["url", "span"])
    return joined_df.select(
        "url", "warc_date", coalesce("nearby", "carried").alias("original")
    )


def _with_payloads(
    outcomes_df: DataFrame, payloads_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    join_keys = ["original_date", "capture"]
    key_counts_df = responses_df.groupBy(
        col("warc_date").alias("original_date"), "capture"
    ).count()
    required_keys_df = materialize(
        key_counts_df.join(
            outcomes_df.select(join_keys).distinct(), join_keys, "left_semi"
        )
    )
    unique_keys_df, duplicate_keys_df = (
        required_keys_df.where(condition).select(join_keys)
        for condition in (col("count") == 1, col("count") > 1)
    )
    matched_df = payloads_df.join(
        broadcast_if_small(unique_keys_df), join_keys, "left_semi"
    )
    if not duplicate_keys_df.isEmpty():
        matched_df = matched_df.unionByName(
            payloads_df.join(
                broadcast_if_small(duplicate_keys_df), join_keys, "left_semi"
            ).distinct()
        )
    # Force a sort-merge join: the planner can't estimate the size of parsed payloads and must not broadcast them.
    return outcomes_df.join(matched_df.hint("merge"), join_keys, "left").select(
        *outcomes_df.drop("capture").columns, "payload"
    )
