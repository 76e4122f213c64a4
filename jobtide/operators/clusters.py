"""Reposting clusters: postings that are the same job posted again.

Two posting ids are linked when their descriptions are equal, or when
company, title and location (each in key form) are all present and equal.
Clusters are the connected components of those links.

Links are never expanded into pairs: every member of a link group points at the
group's least id, and the components of those links are found by contraction
(:mod:`jobtide.operators.components`), so a long chain of reposts takes few
rounds and a group holding a third of all ids is split like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.functions.text import lookup_key, parse_posting_date
from jobtide.operators.cleaning import latest_per_key
from jobtide.operators.components import connected_components, lookup_join
from jobtide.session import stored


def link_groups(latest: DataFrame) -> DataFrame:
    """(id, group) rows: the text group and the company group of every posting.

    Texts are grouped by their SHA-256 digest so that long descriptions are
    not shuffled; the (company, title, location) triple by the digest of its
    JSON form, which keeps the three parts apart.
    """
    text_group = F.when(F.col("text").isNotNull(),
                        F.concat(F.lit("t"), F.sha2(F.col("text"), 256)))
    parts = [lookup_key(c) for c in ("company_name", "role", "location")]
    all_present = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    triple_group = F.when(all_present, F.concat(F.lit("c"), F.sha2(F.to_json(F.array(*parts)),
                                                                    256)))
    return latest.select("id", F.explode(F.array(text_group, triple_group)).alias("grp")) \
        .where(F.col("grp").isNotNull())


def repost_clusters(postings: DataFrame) -> DataFrame:
    """Each posting id with its cluster (least id of its component) and size."""
    latest = latest_per_key(
        postings.select("id", "text", "company_name", "role", "location",
                        *schemas.DELIVERY_ORDER),
        ["id"], schemas.DELIVERY_ORDER)
    groups = stored(link_groups(latest), "repost-groups")
    first = groups.groupBy("grp").agg(F.min("id").alias("b"), F.count("*").alias("_members"))
    links = lookup_join(groups, first.where(F.col("_members") > 1), "grp") \
        .select(F.col("id").alias("a"), "b")
    clusters = stored(connected_components(links), "repost-clusters")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("cluster_size"))
    sized = lookup_join(clusters, sizes, "component") \
        .select("id", F.col("component").alias("cluster_id"), "cluster_size")
    alone = postings.select("id").distinct().join(clusters, "id", "left_anti")
    return sized.unionByName(alone.select("id", F.col("id").alias("cluster_id"),
                                          F.lit(1).cast("bigint").alias("cluster_size")))


def repost_spans(postings: DataFrame, clustered: DataFrame) -> DataFrame:
    """How long each reposted role stayed on the boards.

    ``clustered`` holds ``(id, cluster_id, cluster_size)`` rows from
    :func:`repost_clusters`. For every cluster of two or more ids the first
    and last posting instants (the parsed ``date_posted`` of its members'
    deliveries) and the span between them in days; dates that do not parse
    are left out, and a cluster with none has null bounds. Each id is first
    reduced to its earliest and latest instant, then clusters take the
    minimum and maximum, both with partial aggregation, so a cluster holding
    a third of all ids is no hot spot.
    """
    posted = parse_posting_date("date_posted")
    per_id = (postings.select("id", posted.alias("_posted")).groupBy("id")
              .agg(F.min("_posted").alias("_first"), F.max("_posted").alias("_last")))
    spans = (clustered.where(F.col("cluster_size") > 1).join(per_id, "id", "left")
             .groupBy("cluster_id", "cluster_size")
             .agg(F.min("_first").alias("first_posted"), F.max("_last").alias("last_posted")))
    seconds = F.timestamp_diff("SECOND", F.col("first_posted"), F.col("last_posted"))
    return spans.select("cluster_id", "cluster_size", "first_posted", "last_posted",
                        (seconds / 86400.0).alias("span_days"))
