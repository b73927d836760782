"""Web access-log reports: parsing, derived keys and the per-key KPIs.

Every report counts each (file, line_offset) once. The line is parsed and the
report's own columns derived per row first; only then are copies dropped, so
the deduplicating shuffle carries a few short columns instead of whole lines.
Each line is matched against the log pattern once, and validity is read from
that match. Conditions on derived columns are applied to aggregate outputs, so
Catalyst cannot push them below the projection and match the line again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.functions import accesslog as al
from logsmith.functions.ipv4 import ip_number
from logsmith.operators import aggregate as agg
from logsmith.operators.sketches import approx_distinct
from logsmith.operators.topk import top_k, top_k_per_group
from logsmith.sources.lines import LINE_KEY, distinct_lines

PARSED_COLUMNS = ["file", "line_offset", "valid", *al.ACCESS_LOG_FIELDS]
ENRICHED_COLUMNS = ["file", "line_offset", "remote_addr", "url", "hour", "bytes",
                    "referrer_domain", "ip_num", "status", "http_user_agent"]


def with_log_fields(lines: DataFrame, pattern: str = al.COMBINED_LOG_PATTERN) -> DataFrame:
    """Add ``valid`` and the ten log fields (null on invalid lines) to each row.

    Each line is rewritten once into all its groups; the shape of the result
    says whether it matched, and each field reads its group.
    """
    groups = al.matched_groups(F.col("value"), pattern)
    fields = {n: F.when(F.col("valid"), al.group_field(F.col("_groups"), n))
              for n in al.ACCESS_LOG_FIELDS}
    return (lines.withColumn("_groups", groups)
            .withColumn("valid", F.coalesce(al.groups_matched(F.col("_groups")), F.lit(False)))
            .withColumns(fields).drop("_groups"))


def with_log_keys(log: DataFrame) -> DataFrame:
    """Add the derived keys: url, hour, bytes, referrer_domain and ip_num."""
    return log.withColumns(log_keys_from_fields())


def log_keys_from_fields() -> dict[str, Column]:
    """Derived key expressions over the log field columns."""
    return {
        "url": al.url_of(F.col("request")),
        "hour": al.hour_of(F.col("time_local")),
        "bytes": al.bytes_of(F.col("body_bytes_sent")),
        "referrer_domain": al.referrer_domain_of(F.col("http_referer")),
        "ip_num": ip_number(F.col("remote_addr")),
    }


# The log field each derived key is computed from.
KEY_SOURCES = {"url": "request", "hour": "time_local", "bytes": "body_bytes_sent",
               "referrer_domain": "http_referer", "ip_num": "remote_addr"}


def _line_fields(lines: DataFrame, fields: list[str]) -> tuple[DataFrame, Column]:
    """Add the named log fields to each line; return the frame and its validity test.

    No separate pattern test runs: when a needed field is never empty on a
    matching line, its extraction proves the match; otherwise (or for three or
    more fields) one rewrite yields every group and its shape proves the match.
    """
    value = F.col("value")
    proof = next((f for f in fields if f in al.NON_EMPTY_FIELDS), None)
    if len(fields) >= 3 or proof is None:
        grouped = lines.withColumn("_groups", al.matched_groups(value))
        out = grouped.withColumns({n: al.group_field(F.col("_groups"), n) for n in fields})
        return out, al.groups_matched(F.col("_groups"))
    out = lines.withColumns({n: al.access_field(value, n) for n in fields})
    return out, F.col(proof).cast("string") != ""


def valid_requests(lines: DataFrame, columns: Sequence[str], max_status: int | None = None,
                   once: bool = True, with_line_key: bool = False) -> DataFrame:
    """Valid lines, once each, with only ``columns`` (fields or derived keys).

    Only the fields a report needs are extracted, each line is matched once, and
    validity comes from that match. For counting reports (``once``) the validity
    flag rides through the deduplicating aggregate as ``max(valid)`` and is
    tested on its output, where Catalyst cannot push the test back below the
    projection and repeat the match. Reports that keep only some rows (a good
    hour, a numeric size) aggregate conditionally and drop empty groups
    (:mod:`logsmith.operators.aggregate`) for the same reason. ``max_status``
    drops responses above that status. Reports over sets of values pass
    ``once=False``: a copy of a line cannot change a set, so they skip the
    deduplicating shuffle; invalid lines then come back with every column null,
    and such reports drop null values and empty groups after aggregating.

    ``lines`` may also be a stored table of :func:`parse_access_log`, which is not
    matched again.
    """
    needed = {KEY_SOURCES.get(c, c) for c in columns}
    if max_status is not None:
        needed.add("status")
    fields = sorted(n for n in needed if n in al.ACCESS_LOG_FIELDS)
    derived = log_keys_from_fields()
    if "valid" in lines.columns:
        log = valid_lines(lines, max_status).withColumns({c: derived[c] for c in columns if c in derived})
        return log.select(*(LINE_KEY if with_line_key else []), *columns)
    if not lines.isStreaming:
        log, valid = _line_fields(lines, fields)
        if max_status is not None:
            valid = valid & F.coalesce(F.col("status") <= max_status, F.lit(False))
        log = log.withColumn("_valid", valid)
        log = log.withColumns({c: derived[c] for c in columns if c in derived})
        if not once:
            # Invalid lines keep their row with every column null; set-valued
            # reports ignore nulls and drop groups left empty.
            return log.select(*[F.when(F.col("_valid"), F.col(c)).alias(c) for c in columns])
        kept = (log.groupBy(*LINE_KEY, *columns).agg(F.max("_valid").alias("_valid"))
                .where("_valid"))
        return kept.select(*(LINE_KEY if with_line_key else []), *columns)
    value = F.col("value")
    log = lines.where(al.is_access_line(value))
    if len(fields) >= 3:
        log = (log.withColumn("_groups", al.matched_groups(value))
               .withColumns({n: al.group_field(F.col("_groups"), n) for n in fields})
               .drop("_groups"))
    else:
        log = log.withColumns({n: al.access_field(value, n) for n in fields})
    if max_status is not None:
        log = log.where(F.col("status") <= max_status)
    log = log.withColumns({c: derived[c] for c in columns if c in derived})
    if not once:
        return log.select(*columns)
    once_each = distinct_lines(log.select(*LINE_KEY, *columns))
    return once_each if with_line_key else once_each.select(*columns)


# ---------------------------------------------------------------- derived columns and filters
# DataFrame helpers over a parsed log (the columns of parse_access_log). The
# reports above derive the same columns inline from the needed fields only.

def with_url(log: DataFrame, strip_query: bool = True) -> DataFrame:
    """Add ``url``: the request target, cut before its first '?' unless that comes first."""
    url = al.url_of(F.col("request")) if strip_query else F.col("request")
    return log.withColumn("url", url)


def with_hour(log: DataFrame) -> DataFrame:
    """Add ``hour`` ('yyyyMMddHH' on the log's wall clock, null for a bad time)."""
    return log.withColumn("hour", al.hour_of(F.col("time_local")))


def with_bytes(log: DataFrame) -> DataFrame:
    """Add ``bytes``: the response size as a 64-bit integer, null when not numeric."""
    return log.withColumn("bytes", al.bytes_of(F.col("body_bytes_sent")))


def with_referrer_domain(log: DataFrame) -> DataFrame:
    """Add ``referrer_domain``: the lower-cased referring host, or '-'."""
    return log.withColumn("referrer_domain", al.referrer_domain_of(F.col("http_referer")))


def valid_lines(log: DataFrame, max_status: int | None = None) -> DataFrame:
    """Valid parsed lines, optionally only responses at or below ``max_status``."""
    kept = log.where("valid")
    return kept if max_status is None else kept.where(F.col("status") <= max_status)


def referred_requests(log: DataFrame) -> DataFrame:
    """Lines with a referring domain (``referrer_domain`` other than '-')."""
    return log.where(F.col("referrer_domain") != "-")


def sized_requests(log: DataFrame) -> DataFrame:
    """Lines with a numeric response size."""
    return log.where(F.col("bytes").isNotNull())


def timed_requests(log: DataFrame) -> DataFrame:
    """Lines with a real date-time."""
    return log.where(F.col("hour").isNotNull())


def locatable_requests(log: DataFrame) -> DataFrame:
    """Lines with an IPv4 client address."""
    return log.where(F.col("ip_num").isNotNull())


# ---------------------------------------------------------------- shared tables

def ingest_access_lines(lines: DataFrame) -> DataFrame:
    """Raw lines once each, with the file's day and the line's position in its file.

    ``day`` is the trailing yyyyMMdd of the file name. ``line_no`` is the 1-based
    rank of the line's offset in its file, a running count per file over
    range-partitioned line keys, so one very large file is numbered by many
    tasks. Only the keys are numbered (and checkpointed); the numbers are then
    joined back to the lines, so the line text is shuffled once.
    """
    once = distinct_lines(lines)
    day_text = F.regexp_extract("file", r"([0-9]{8})$", 1)
    keys = lines.select(*LINE_KEY).distinct()
    numbers = agg.prefix_sum(keys, "line_offset", F.lit(1), "line_no", group=["file"])
    numbered = once.join(numbers, LINE_KEY)
    return numbered.select(
        "file", "line_offset", "value",
        F.try_to_date(F.when(day_text != "", day_text), "yyyyMMdd").alias("day"),
        "line_no",
    )


def parse_access_log(lines: DataFrame, pattern: str = al.COMBINED_LOG_PATTERN) -> DataFrame:
    """Every distinct line with ``valid`` and its ten fields (null when invalid).

    ``pattern`` may name another log layout with the same ten capture groups.
    """
    return distinct_lines(with_log_fields(lines, pattern).select(*PARSED_COLUMNS))


def enrich_access_log(lines: DataFrame) -> DataFrame:
    """Every valid distinct line with the keys all log reports group by."""
    keys = [c for c in ENRICHED_COLUMNS if c not in LINE_KEY]
    return valid_requests(lines, keys, with_line_key=True).select(*ENRICHED_COLUMNS)


def access_log_rejects(lines: DataFrame) -> DataFrame:
    """Distinct lines that do not match the log format, unchanged, for quarantine."""
    bad = lines.where(~F.coalesce(al.is_access_line(F.col("value")), F.lit(False)))
    return distinct_lines(bad.select("file", "line_offset", "value"))


REJECTION_REASONS = ["invalid_line", "bad_time", "bad_bytes", "bad_ip"]


def rejection_counts(lines: DataFrame) -> DataFrame:
    """Lines each report drops, by reason; the bad_* reasons count valid lines only."""
    log = with_log_keys(with_log_fields(lines))
    flags = distinct_lines(log.select(
        *LINE_KEY,
        (~F.col("valid")).alias("invalid_line"),
        (F.col("valid") & F.col("hour").isNull()).alias("bad_time"),
        (F.col("valid") & F.col("bytes").isNull()).alias("bad_bytes"),
        (F.col("valid") & F.col("ip_num").isNull()).alias("bad_ip"),
    ))
    totals = flags.agg(*[F.count_if(F.col(r)).alias(r) for r in REJECTION_REASONS])
    return totals.unpivot([], REJECTION_REASONS, "reason", "n").select(
        "reason", F.col("n").cast("bigint"))


# ---------------------------------------------------------------- per-key KPIs

def page_views(lines: DataFrame, max_status: int | None = None) -> DataFrame:
    """Valid requests per URL (query string cut); every status counts unless capped."""
    return agg.group_count(valid_requests(lines, ["url"], max_status=max_status),
                           ["url"], "views")


def page_views_below_status(lines: DataFrame, max_status: int = 399) -> DataFrame:
    """Page views among responses whose status is at most ``max_status``."""
    return page_views(lines, max_status=max_status)


def unique_ips_by_url(lines: DataFrame) -> DataFrame:
    """Distinct client address texts per URL."""
    return agg.distinct_where(valid_requests(lines, ["url", "remote_addr"], once=False),
                              ["url"], "remote_addr", F.lit(True), "unique_ips")


def unique_ips_by_url_running(lines: DataFrame) -> DataFrame:
    """Distinct addresses over all URLs up to each URL in byte order (a running count)."""
    return agg.running_distinct(valid_requests(lines, ["url", "remote_addr"], once=False),
                                "url", "remote_addr", "unique_ips")


def hits_by_hour(lines: DataFrame) -> DataFrame:
    """Valid requests per wall-clock date-hour; bad times dropped."""
    return agg.count_present(valid_requests(lines, ["hour"]), ["hour"], "hour", "hits")


def hits_by_user_agent(lines: DataFrame) -> DataFrame:
    """Valid requests per user-agent text, exactly as logged."""
    return agg.group_count(valid_requests(lines, ["http_user_agent"]),
                           ["http_user_agent"], "hits")


def bytes_by_url(lines: DataFrame) -> DataFrame:
    """Response bytes per URL over lines with a numeric size (64-bit sums)."""
    return agg.sum_present(valid_requests(lines, ["url", "bytes"]), ["url"], "bytes",
                           "total_bytes")


def _referred() -> Column:
    """Lines with a referring domain ('-' means none)."""
    return F.col("referrer_domain") != "-"


def unique_ips_by_referrer(lines: DataFrame) -> DataFrame:
    """Distinct client address texts per referring domain ('-' excluded)."""
    rows = valid_requests(lines, ["referrer_domain", "remote_addr"], once=False)
    return agg.distinct_where(rows, ["referrer_domain"], "remote_addr", _referred(), "unique_ips")


def unique_ips_by_referrer_running(lines: DataFrame) -> DataFrame:
    """Running distinct addresses over referring domains in byte order."""
    rows = valid_requests(lines, ["referrer_domain", "remote_addr"], once=False)
    return agg.running_distinct(rows, "referrer_domain", "remote_addr", "unique_ips",
                                condition=_referred())


def hits_by_referrer_domain(lines: DataFrame) -> DataFrame:
    """Valid requests per referring domain ('-' excluded)."""
    return agg.count_where(valid_requests(lines, ["referrer_domain"]), ["referrer_domain"],
                           _referred(), "hits")


def hits_by_status(lines: DataFrame) -> DataFrame:
    return agg.group_count(valid_requests(lines, ["status"]), ["status"], "hits")


def status_class_by_hour(lines: DataFrame) -> DataFrame:
    """Valid requests per wall-clock hour and status class ('2xx', '4xx', ...), the error curve.

    The class is the status code's first digit followed by 'xx'; lines with a bad
    time are dropped.
    """
    rows = valid_requests(lines, ["hour", "status"])
    classed = rows.select("hour", F.concat(F.floor(F.col("status") / 100).cast("string"),
                                           F.lit("xx")).alias("status_class"))
    return agg.count_present(classed, ["hour", "status_class"], "hour", "hits")


def hits_by_request(lines: DataFrame) -> DataFrame:
    """Valid requests per full request target, query string kept."""
    return agg.group_count(valid_requests(lines, ["request"]), ["request"], "hits")


def bytes_by_hour(lines: DataFrame) -> DataFrame:
    rows = valid_requests(lines, ["hour", "bytes"])
    kept = rows.withColumn("bytes", F.when(F.col("hour").isNotNull(), F.col("bytes")))
    return agg.sum_present(kept, ["hour"], "bytes", "total_bytes")


def hits_by_url_and_hour(lines: DataFrame) -> DataFrame:
    return agg.count_present(valid_requests(lines, ["url", "hour"]), ["url", "hour"], "hour",
                             "hits")


def unique_ips_by_hour(lines: DataFrame) -> DataFrame:
    rows = valid_requests(lines, ["hour", "remote_addr"], once=False)
    return agg.distinct_where(rows, ["hour"], "remote_addr", F.col("hour").isNotNull(),
                              "unique_ips")


def top_urls_by_hour(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested URLs of each hour; ties by URL bytes, no shared ranks."""
    counts = hits_by_url_and_hour(lines)
    top = top_k_per_group(counts, ["hour"], [F.desc("hits"), F.asc("url")], k, rank="rank")
    return top.select("hour", F.col("rank").cast("int"), "url", "hits")


def top_clients(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k client address texts with the most valid requests."""
    counts = agg.group_count(valid_requests(lines, ["remote_addr"]), ["remote_addr"], "hits")
    top = top_k(counts, [F.desc("hits"), F.asc("remote_addr")], k)
    return top.select(F.col("rank").cast("int"), "remote_addr", "hits")


def request_times_by_url(lines: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile of the logged request time per URL, in seconds.

    Only lines that end in a request time count. The percentiles come from a mergeable
    summary of fixed size, so a URL with very many requests needs no sorted list; each is
    one of the URL's own times, off by at most a thousandth of its requests in rank.
    """
    value = F.col("value")
    rows = distinct_lines(lines.select(
        *LINE_KEY, F.regexp_extract(value, al.TIMED_LINE_PATTERN, al.ACCESS_LOG_FIELDS["request"])
        .alias("request"), F.regexp_extract(value, al.TIMED_LINE_PATTERN, al.REQUEST_TIME_GROUP)
        .try_cast("double").alias("seconds")))
    times = F.percentile_approx("seconds", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), 1000)
    return (rows.groupBy(al.url_of(F.col("request")).alias("url"))
            .agg(F.count("seconds").alias("timed"), times.alias("_times"))
            .where(F.col("timed") > 0)
            .select("url", "timed", *[F.get("_times", i).alias(name)
                                      for i, name in enumerate(("p50", "p95", "p99"))]))


def approx_unique_ips_by_url(lines: DataFrame) -> DataFrame:
    """Sketch estimate of distinct addresses per URL."""
    estimate = approx_distinct(valid_requests(lines, ["url", "remote_addr"], once=False),
                               ["url"], "remote_addr", "unique_ips")
    return estimate.where(F.col("unique_ips") > 0)


def approx_unique_ips_by_referrer(lines: DataFrame) -> DataFrame:
    rows = valid_requests(lines, ["referrer_domain", "remote_addr"], once=False)
    masked = rows.withColumn("remote_addr", F.when(_referred(), F.col("remote_addr")))
    estimate = approx_distinct(masked, ["referrer_domain"], "remote_addr", "unique_ips")
    return estimate.where(F.col("unique_ips") > 0)
