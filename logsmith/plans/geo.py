"""IP range table preparation, address codecs and the region reports.

The range table is a lookup dimension (a few thousand rows). It is cleaned once
per job: rows are read as numbers, and malformed, inverted and overlapping rows
are rejected so that every address falls in at most one kept range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.functions.ipv4 import ip_number, ip_text, lenient_octets, lenient_ip_number
from logsmith.operators import aggregate as agg
from logsmith.operators.rangejoin import locate
from logsmith.operators.sketches import approx_distinct
from logsmith.operators.topk import top_k_per_group
from logsmith.plans.weblog import valid_requests
from logsmith.session import checkpoint_root

RANGE_COLUMNS = ["begin_ip", "end_ip", "country", "area"]
REGION_COLUMNS = ["country", "area", "region"]


def _region_label(country, area):
    """Trimmed country and area, the non-empty ones, joined by one space."""
    parts = [F.when(F.trim(c) != "", F.trim(c)) for c in (country, area)]
    return F.concat_ws(" ", *parts)


def classify_ip_ranges(ranges: DataFrame) -> DataFrame:
    """Distinct range rows with numeric bounds and ``reason`` (null when kept).

    Ranges that are neither malformed nor inverted are put in one total order
    (by bounds, then text and labels). In that order a range overlaps another
    exactly when some earlier range reaches its begin or the next range begins
    inside it; both are found with a distributed scan over range partitions
    (:func:`logsmith.operators.aggregate.neighbours_in_order`), with no copies.
    """
    rows = ranges.select(*RANGE_COLUMNS).distinct().withColumns({
        "begin_num": ip_number(F.col("begin_ip")),
        "end_num": ip_number(F.col("end_ip")),
    })
    reason = (F.when(F.col("begin_num").isNull() | F.col("end_num").isNull(), "malformed")
              .when(F.col("begin_num") > F.col("end_num"), "inverted"))
    rows = rows.withColumn("reason", reason)
    order = [F.col("begin_num"), F.col("end_num"), F.col("begin_ip"), F.col("end_ip"),
             F.col("country").asc_nulls_first(), F.col("area").asc_nulls_first()]
    scanned = agg.neighbours_in_order(rows.where(F.col("reason").isNull()), order,
                                      "end_num", "begin_num")
    overlap = ((F.col("_reach_before") >= F.col("begin_num"))
               | (F.col("_start_after") <= F.col("end_num")))
    checked = scanned.select(
        *RANGE_COLUMNS, "begin_num", "end_num",
        F.when(F.coalesce(overlap, F.lit(False)), F.lit("overlap")).alias("reason"))
    return rows.where(F.col("reason").isNotNull()).unionByName(checked)


def prepare_ip_ranges(ranges: DataFrame) -> DataFrame:
    """Kept ranges: numeric bounds, canonical dotted bounds, labels and region."""
    kept = classify_ip_ranges(ranges).where(F.col("reason").isNull())
    country = F.coalesce(F.col("country"), F.lit(""))
    area = F.coalesce(F.col("area"), F.lit(""))
    return kept.select(
        "begin_num", "end_num",
        ip_text(F.col("begin_num")).alias("begin_ip"),
        ip_text(F.col("end_num")).alias("end_ip"),
        country.alias("country"), area.alias("area"),
        _region_label(country, area).alias("region"),
    )


def ip_range_rejects(ranges: DataFrame) -> DataFrame:
    """Distinct rejected range rows as written, with the first reason that applies."""
    return classify_ip_ranges(ranges).where(F.col("reason").isNotNull()).select(
        *RANGE_COLUMNS, "reason")


def _distinct_addresses(lines: DataFrame) -> DataFrame:
    """Distinct client address texts of valid lines (the null of invalid lines dropped)."""
    rows = valid_requests(lines, ["remote_addr"], once=False)
    return (rows.groupBy("remote_addr").agg(F.count("remote_addr").alias("_n"))
            .where(F.col("_n") > 0).select("remote_addr"))


def address_numbers(lines: DataFrame) -> DataFrame:
    """Each distinct client address text with its strict number and canonical text."""
    addrs = _distinct_addresses(lines)
    num = ip_number(F.col("remote_addr"))
    return addrs.select("remote_addr", num.alias("ip_num"), ip_text(num).alias("ip"))


def lenient_address_numbers(lines: DataFrame) -> DataFrame:
    """Each distinct client address text read by the forgiving octet codec."""
    addrs = _distinct_addresses(lines)
    octets = lenient_octets(F.col("remote_addr"))
    return addrs.select(
        "remote_addr",
        lenient_ip_number(F.col("remote_addr")).alias("ip_num"),
        F.concat_ws(".", *[o.cast("string") for o in octets]).alias("ip"),
    )


def with_ip_number(df: DataFrame, column: str = "remote_addr", lenient: bool = False,
                   name: str = "ip_num") -> DataFrame:
    """Add the IPv4 number of a dotted address column, strictly or by the lenient codec."""
    text = F.col(column)
    return df.withColumn(name, lenient_ip_number(text) if lenient else ip_number(text))


def with_ip_text(df: DataFrame, column: str = "ip_num", name: str = "ip") -> DataFrame:
    """Add the canonical dotted form of an address number column."""
    return df.withColumn(name, ip_text(F.col(column)))


def with_region(df: DataFrame, ranges: DataFrame, ip: str = "ip_num",
                prepared: DataFrame | None = None) -> DataFrame:
    """Add country, area and region of the kept range holding ``ip``.

    ``ranges`` is the raw range table; it is prepared here unless ``prepared``
    is given. An address in no kept range is 'unknown'; a null address
    gets a null region (it never matches the join), so reports can drop it
    after aggregating.
    """
    kept = prepared if prepared is not None else prepare_ip_ranges(ranges)
    located = locate(df, ip, kept, REGION_COLUMNS)
    region = F.when(F.col(ip).isNotNull(), F.coalesce(F.col("region"), F.lit("unknown")))
    return located.withColumn("region", region)


def locate_addresses(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each distinct IPv4 number of valid requests with its place labels."""
    nums = (valid_requests(lines, ["ip_num"], once=False)
            .groupBy("ip_num").agg(F.count("ip_num").alias("_n")).where(F.col("_n") > 0))
    located = with_region(nums, ranges)
    return located.select("ip_num", ip_text(F.col("ip_num")).alias("ip"), *REGION_COLUMNS)


def _located_requests(lines, ranges, columns, once=True):
    """Valid requests with ``region`` (null when the client address is not IPv4)."""
    rows = valid_requests(lines, ["ip_num", *columns], once=once)
    return with_region(rows, ranges)


def hits_by_region(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Valid IPv4 requests per region of the client address.

    Requests are counted per address first, so each address is looked up once.
    """
    addresses = agg.count_present(valid_requests(lines, ["ip_num"]), ["ip_num"], "ip_num", "_hits")
    return agg.group_sum(with_region(addresses, ranges), ["region"], "_hits", "hits")


def unique_ips_by_region(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct IPv4 numbers per region."""
    located = _located_requests(lines, ranges, [], once=False)
    return agg.distinct_where(located, ["region"], "ip_num", F.col("region").isNotNull(),
                              "unique_ips")


def approx_unique_ips_by_region(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    located = _located_requests(lines, ranges, [], once=False)
    estimate = approx_distinct(located, ["region"], "ip_num", "unique_ips")
    return estimate.where(F.col("region").isNotNull())


def hits_by_region_and_hour(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    located = _located_requests(lines, ranges, ["hour"])
    return agg.count_where(located, ["region", "hour"],
                           F.col("region").isNotNull() & F.col("hour").isNotNull(), "hits")


def top_urls_by_region(lines: DataFrame, ranges: DataFrame, k: int = 5) -> DataFrame:
    """The k most requested URLs per region; ties by URL bytes, no shared ranks."""
    counts = agg.count_present(_located_requests(lines, ranges, ["url"]), ["region", "url"],
                               "region", "hits")
    top = top_k_per_group(counts, ["region"], [F.desc("hits"), F.asc("url")], k, rank="rank")
    return top.select("region", F.col("rank").cast("int"), "url", "hits")


def unlisted_ranges_by_hits(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Address blocks that no kept range covers and clients use, with their requests.

    A block reaches from one kept range to the next. Blocks are disjoint like the ranges
    themselves, so addresses are looked up in them in the same way.
    """
    checkpoint_root(lines.sparkSession)
    addresses = agg.count_present(valid_requests(lines, ["ip_num"]), ["ip_num"], "ip_num", "_hits")
    kept = prepare_ip_ranges(ranges).select("begin_num", "end_num")
    below = kept.sparkSession.range(1).select(F.lit(-1).cast("long").alias("begin_num"),
                                              F.lit(-1).cast("long").alias("end_num"))
    ordered = agg.neighbours_in_order(kept.unionAll(below), [F.col("begin_num")], "end_num", "begin_num")
    gaps = (ordered.select((F.col("end_num") + 1).alias("begin_num"),
                           (F.coalesce("_start_after", F.lit(1 << 32)) - 1).alias("end_num"))
            .where("begin_num <= end_num").withColumn("gap", F.struct("begin_num", "end_num")).checkpoint())
    return (locate(addresses, "ip_num", gaps, ["gap"]).where("gap is not null").groupBy("gap")
            .agg(F.sum("_hits").alias("hits"), F.count(F.lit(1)).alias("unique_ips"))
            .select(ip_text(F.col("gap.begin_num")).alias("begin_ip"),
                    ip_text(F.col("gap.end_num")).alias("end_ip"), "hits", "unique_ips"))
