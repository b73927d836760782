"""Where a site's traffic concentrates and when it is out of the ordinary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.operators import aggregate as agg
from logsmith.plans.weblog import valid_requests
from logsmith.session import checkpoint_root


def _middle(values: Column) -> Column:
    """The median of an array; of an even number of values the mean of the middle two."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_hours(lines: DataFrame, limit: float = 5.0) -> DataFrame:
    """Hours in which a server had far more or fewer requests than usual at that time of day.

    Usual is the median over all days, and ``deviation`` counts median absolute differences
    from it (at least one request). Neither is moved by a few bad days. Hours without any
    request count as 0, also on days on which only other servers wrote.
    """
    checkpoint_root(lines.sparkSession)
    requests = valid_requests(lines, ["hour"], with_line_key=True)
    hits = agg.count_present(requests.withColumn("server", F.substring_index("file", "/", 1)),
                             ["server", "hour"], "hour", "hits").checkpoint()
    day, clock = F.substring("hour", 1, 8), F.substring("hour", 9, 2)
    # One row per calendar day in the logs.
    days = [row[0] for row in hits.select(day.alias("day")).distinct().orderBy("day").collect()]
    if not days:
        return hits.select("server", "hour", "hits", F.lit(0.0).alias("usual"), F.lit(0.0).alias("deviation"))
    per_clock = hits.groupBy("server", clock.alias("clock")).agg(
        F.map_from_entries(F.collect_list(F.struct(day, "hits"))).alias("_by_day"))
    listed = F.transform(F.array(*[F.lit(d) for d in days]), lambda d: F.struct(
        d.alias("day"), F.coalesce(F.try_element_at("_by_day", d), F.lit(0).cast("long")).alias("hits")))
    judged = (per_clock.withColumn("_days", listed).withColumn("usual", _middle(F.col("_days.hits")))
              .withColumn("_spread", F.greatest(F.lit(1.0), _middle(
                  F.transform("_days.hits", lambda h: F.abs(h - F.col("usual")))))))
    return (judged.select("server", "clock", "usual", "_spread", F.inline("_days"))
            .where(F.abs(F.col("hits") - F.col("usual")) > limit * F.col("_spread"))
            .select("server", F.concat("day", "clock").alias("hour"), "hits", "usual",
                    ((F.col("hits") - F.col("usual")) / F.col("_spread")).alias("deviation")))


def busy_url_folders(lines: DataFrame, per_mille: int = 5) -> DataFrame:
    """Folders and pages with at least 0.5% of all requests beyond those of their own busy parts.

    A url lies in all folders on its way. Longer places are decided first, and their
    requests no longer count for the places around them. Requests are counted per url before
    urls are laid out into places. Few places have enough requests to come into question (at
    most 200 at any depth), so the decision among them is made in one place.
    """
    checkpoint_root(lines.sparkSession)
    urls = agg.group_count(valid_requests(lines, ["url"]), ["url"], "hits").checkpoint()
    total = urls.agg(F.coalesce(F.sum("hits"), F.lit(0))).first()[0]
    parts = F.split("url", "/")
    folders = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                          lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    places = F.array_distinct(F.concat(F.array("url"), F.when(F.size(parts) > 1, folders)
                                       .otherwise(F.array().cast("array<string>"))))
    counts = (urls.select(F.explode(places).alias("place"), "hits").groupBy("place")
              .agg(F.sum("hits").alias("all_hits")).where(F.col("all_hits") * 1000 >= per_mille * total))
    own, busy = {}, []
    found = {row.place: row.all_hits for row in counts.collect()}
    for place in sorted(found, key=len, reverse=True):
        # What busy places within this one have taken was noted when they were decided.
        left = found[place] - own.get(place, 0)
        taken = 0
        if left * 1000 >= per_mille * total:
            busy.append((place, left, found[place]))
            taken = left
        for end in range(len(place) - 1, 0, -1):
            if place[end - 1] == "/":
                own[place[:end]] = own.get(place[:end], 0) + taken
    return lines.sparkSession.createDataFrame(busy, "place string, own_hits bigint, all_hits bigint")


def url_visitors(lines: DataFrame, lg_size: int = 14) -> DataFrame:
    """``url``, its ``hits`` and a summary of its ``visitors`` that can be merged and intersected.

    A summary holds up to 2 ** ``lg_size`` hashes, those with the smallest values, whatever
    the number of visitors. Stored once, it answers later questions without the logs.
    """
    rows = valid_requests(lines, ["url", "remote_addr"])
    return rows.groupBy("url").agg(F.count(F.lit(1)).alias("hits"),
                                   F.theta_sketch_agg("remote_addr", lg_size).alias("visitors"))


def shared_visitors(summaries: DataFrame, group: str, lg_size: int = 14) -> DataFrame:
    """Estimated visitors in common of every two groups of urls: ``a``, ``b``, ``shared``.

    ``summaries`` are those of :func:`url_visitors` with the column ``group`` (null: in none),
    of which there should be few, as each pair makes a row.
    """
    merged = (summaries.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("name"))
              .agg(F.theta_union_agg("visitors", lg_size).alias("visitors")))
    a = merged.select(F.col("name").alias("a"), F.col("visitors").alias("_a"))
    b = merged.select(F.col("name").alias("b"), F.col("visitors").alias("_b"))
    return a.join(b, F.col("a") < F.col("b")).select(
        "a", "b", F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).cast("double").alias("shared"))


def visitor_overlap_by_section(summaries: DataFrame, per_cent: int = 1) -> DataFrame:
    """Estimated visitors shared by the site's sections that have at least 1% of the requests.

    A section is the first folder of a url, or '/' for pages outside of one.
    """
    parts = F.split("url", "/")
    section = F.when(F.size(parts) > 2, F.concat(F.array_join(F.slice(parts, 1, 2), "/"), F.lit("/"))).otherwise("/")
    summaries = summaries.withColumn("section", section)
    hits = summaries.groupBy("section").agg(F.sum("hits").alias("_hits"))
    total = hits.agg(F.sum("_hits").alias("_total"))
    # At most 100 sections have that many.
    large = hits.join(F.broadcast(total), F.col("_hits") * 100 >= F.col("_total") * per_cent).select("section")
    return shared_visitors(summaries.join(F.broadcast(large), "section"), "section").withColumnsRenamed(
        {"a": "section_a", "b": "section_b"})
