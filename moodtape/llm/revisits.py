"""Resolve WARC "not modified" revisit records to their original content.

When a server answers a crawler's conditional request with 304, the archive stores a revisit record
without a body. Its content comes from the latest earlier full response for the same URL, provided
their validators match. Its headers are the stored headers, updated according to RFC 9111.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    upper,
    url_decode,
    when,
    xxhash64,
)

from moodtape.functions.columns import ColumnLike
from moodtape.llm.corpus import materialize, bind_once
from moodtape.operators.joins import SaltedRows

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that describe the stored body, and hop-by-hop headers. A 304 response must not update
# either kind.
BODY_HEADERS = (
    "content-encoding",
    "content-length",
    "content-range",
    "transfer-encoding",
)
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)

# Query parameters that are only used for tracking and do not affect the content.
TRACKING_PARAMETERS = "utm_[a-z_]+|fbclid|gclid"

_ORIGIN = r"^\s*<?([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#>\s]+)"

# A percent-encoded unreserved character: a letter, a digit or one of "-._~".
_UNRESERVED_ESCAPE = r"(?i)^%([46][1-9a-f]|[57][0-9a]|3[0-9]|2[de]|5f|7e)"


def canonical_url(url: ColumnLike) -> Column:
    """Return the canonical form of a URL, or null if it lacks a scheme or host.

    The scheme and host are lowercased. Angle brackets, user info, default ports, fragments and
    tracking parameters are dropped, the other parameters are sorted, and an empty path becomes "/".
    Percent-encoding and the segments "." and ".." are normalized according to RFC 3986.
    """

    def extract(pattern: str) -> Column:
        return regexp_extract(url, pattern, 1)

    origin = regexp_replace(
        lower(extract(_ORIGIN)),
        r"^(?:(http://)(?:.*@)?(.*?)\.?(?::80)?|(https://)(?:.*@)?(.*?)\.?(?::443)?)$",
        "$1$2$3$4",
    )
    parameters = F.filter(
        split(
            bind_once(extract(r"^[^?#]*\?([^#>]*)"), _normalize_percent_encoding), "&"
        ),
        lambda param: ~param.rlike(f"(?i)^(?:$|(?:{TRACKING_PARAMETERS})(?:=|$))"),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "^(?=.)", "?")
    path = bind_once(
        extract(r"^[^/?#]*//[^/?#]*/([^?#>]*)"), _normalize_percent_encoding
    )
    normalized_url = concat(
        origin, lit("/"), bind_once(path, _remove_dot_segments), query
    )
    return when(regexp_like(url, lit(_ORIGIN)), normalized_url)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_token(token: Column) -> Column:
        decoded = when(token.rlike(_UNRESERVED_ESCAPE), url_decode(token))
        return decoded.when(token.startswith("%"), upper(token)).otherwise(token)

    tokens = regexp_extract_all(text, lit("%[0-9a-fA-F]{2}|%|[^%]+"), 0)
    normalized = array_join(transform(tokens, normalize_token), "")
    return when(text.contains("%"), normalized).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve "." and ".." segments in a root-relative path, ignoring ".." at the root."""

    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, greatest(size(stack) - 1, lit(0)))
        dot_cases = when(segment == ".", stack).when(segment == "..", parent)
        return dot_cases.otherwise(array_append(stack, segment))

    segments = split(regexp_replace(path, r"(^|/)\.\.?\z", "$0/"), "/")
    normalized = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path.rlike(r"(^|/)\.\.?(/|\z)"), normalized).otherwise(path)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``warc.parse_warc``.

    Each row has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``date``, the
    ``response_id`` and ``response_date`` of the latest earlier full response (status 200, neither
    truncated nor corrupt), and an ``outcome``:

    - ``resolved``: ``headers`` holds the merged headers and ``payload`` the response body;
    - ``validator_mismatch``: the ETag (falling back to Last-Modified), payload digest or referenced
      record id does not match the response;
    - ``unverified``: either record has an ETag or Last-Modified, but nothing can be compared;
    - ``no_earlier_response``: none was found, including when the URL or date is null or invalid.

    The response must be strictly earlier than the revisit. Ties between responses go to the
    greatest record id. Duplicate responses count once, while duplicate revisits each produce a row.
    Null headers are treated as empty, bodies are never truncated, other columns are ignored, and
    empty input produces empty output.
    """
    warc_type = lower("warc_type")
    is_intact = isnull("problem")
    is_full_response = (
        (warc_type == "response")
        & (F.col("status") == 200)
        & isnull("truncated")
        & is_intact
    )
    is_revisit = (warc_type == "revisit") & F.col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    metadata_cols = ["record_id", "url", "date", "refers_to", "payload_digest"]
    headers = coalesce("headers", array()).alias("headers")
    captures = materialize(
        records.where(is_full_response | is_revisit).select(
            canonical_url("url").alias("canonical_url"),
            *metadata_cols,
            headers,
            when(
                is_full_response, xxhash64(*metadata_cols, "headers", "payload")
            ).alias("body"),
            when(is_full_response, F.col("payload")).alias("payload"),
        )
    )

    revisits = _with_latest_response(captures.drop("payload")).withColumn(
        "outcome", _resolution_status()
    )
    is_resolved = F.col("outcome") == "resolved"
    classified = materialize(
        revisits.select(
            "record_id",
            "url",
            "canonical_url",
            "date",
            "outcome",
            F.col("response.record_id").alias("response_id"),
            F.col("response.date").alias("response_date"),
            when(
                is_resolved, _merge_headers(F.col("response.headers"), F.col("headers"))
            ).alias("headers"),
            F.col("response.body").alias("body"),
        )
    )

    # Keep the payloads out of the as-of join so they are shuffled only once.
    join_keys = ["canonical_url", "body"]
    payloads = (
        captures.where(isnotnull("body"))
        .select(*join_keys, "payload")
        .dropDuplicates(join_keys)
    )
    resolved = SaltedRows(classified.where(is_resolved), join_keys).join(payloads)
    all_revisits = resolved.unionByName(
        classified.where(~is_resolved), allowMissingColumns=True
    )
    return all_revisits.select(*classified.drop("body").columns, "payload")


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier ``response`` for its URL.

    Captures are range-partitioned by URL and time to spread a skewed URL over many tasks. When a
    URL spans partitions, its latest response is carried forward into the later ones.
    """
    is_response = isnotnull("body")
    sort_keys = ["date", is_response, "record_id", "body"]
    has_url_and_date = isnotnull("canonical_url") & isnotnull("date")
    response = struct("date", "record_id", "body", "payload_digest", "headers")
    partitioned = captures.repartitionByRange("canonical_url", *sort_keys)
    timeline = materialize(partitioned.withColumn("range", spark_partition_id()))
    timeline = timeline.withColumn(
        "response", when(is_response & has_url_and_date, response)
    )

    # Only a partition's last response can affect later partitions, so one row each is enough.
    keyed_response = when(isnotnull("response"), struct("canonical_url", "response"))
    preceding_partitions = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_responses = (
        timeline.groupBy("range")
        .agg(F.max(keyed_response).alias("last"))
        .select("range", F.max("last").over(preceding_partitions).alias("last"))
        .where(isnotnull("last"))
        .select("range", "last.*", F.col("last.response.body").alias("body"))
    )
    fill_window = Window.partitionBy("range", "canonical_url").orderBy(*sort_keys)
    fill_window = fill_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        timeline.unionByName(boundary_responses, allowMissingColumns=True)
        .withColumn("response", last("response", ignorenulls=True).over(fill_window))
        .where(~is_response)
    )


def _resolution_status() -> Column:
    new_etag, old_etag = (
        _first_header_value(col, "etag") for col in ("headers", "response.headers")
    )
    new_last_modified, old_last_modified = (
        _first_header_value(col, "last-modified")
        for col in ("headers", "response.headers")
    )
    # A weak ETag on the revisit also matches its strong form; a strong ETag must match exactly.
    etag_matches = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    validators_match = least(
        coalesce(etag_matches, new_last_modified == old_last_modified),
        lower("payload_digest") == lower("response.payload_digest"),
        F.col("refers_to") == F.col("response.record_id"),
    )
    has_validator = isnotnull(
        coalesce(new_etag, old_etag, new_last_modified, old_last_modified)
    )
    return (
        when(isnull("response"), "no_earlier_response")
        .when(~validators_match, "validator_mismatch")
        .when(validators_match | ~has_validator, "resolved")
        .otherwise("unverified")
    )


def _header_values(headers: ColumnLike, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _first_header_value(headers: ColumnLike, name: str) -> Column:
    return get(_header_values(headers, name), 0)


def _merge_headers(stored: Column, updates: Column) -> Column:
    """Upsert revisit headers into the stored ones by name, skipping body and hop-by-hop headers."""
    connection_options = split(
        lower(concat_ws(",", _header_values(updates, "connection"))), r"\s*,\s*"
    )
    excluded_names = concat(
        lit([*BODY_HEADERS, *CONNECTION_HEADERS]), connection_options
    )
    updated_names = array_except(
        transform(updates["name"], lambda name: lower(name)), excluded_names
    )

    def upsert_headers(names: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return coalesce(array_contains(names, lower(header["name"])), lit(False))

        return concat(
            F.filter(stored, lambda header: ~is_updated(header)),
            F.filter(updates, is_updated),
        )

    return bind_once(updated_names, upsert_headers)
