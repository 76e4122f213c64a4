"""Places that free text names, found by joining pieces of the text to a list of names.

A name occurs where the text holds it with no letter, digit or combining mark
directly before or after it. An occurrence inside one of a longer name does not
count, so "new york" does not name "york".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.locations import REMOTE, UNKNOWN
from jobtide.functions.text import lookup_key
from jobtide.session import sized_broadcast

WORD_CHARACTER = r"^[\p{L}\p{Nd}\p{M}]"


def _pieces(text: str, longest: Column) -> Column:
    """Every piece of at most ``longest`` characters that starts and ends at an edge of a word."""
    chars = F.split(text, "")
    size = F.size(chars)

    def free(at: Column) -> Column:
        return ~F.coalesce(F.get(chars, at - 1).rlike(WORD_CHARACTER), F.lit(False))

    starts = F.filter(F.sequence(F.lit(1), size), lambda i: free(i - 1))
    return F.flatten(F.transform(starts, lambda i: F.transform(
        F.filter(F.sequence(i, F.least(i + longest - 1, size)), lambda j: free(j + 1)),
        lambda j: F.struct(i.alias("first"), j.alias("last"),
                           F.array_join(F.slice(chars, i, j - i + 1), "").alias("name")))))


def named_in(texts: DataFrame, text_col: str, names: DataFrame) -> DataFrame:
    """``texts`` with ``names``: the distinct names that each text holds, null if none.

    ``texts`` has one row per text and ``names`` one column, ``name``, of distinct
    non-empty names. Null and empty texts name nothing.
    """
    longest = names.agg(F.coalesce(F.max(F.char_length("name")), F.lit(1))).scalar()
    found = (texts.where(F.char_length(text_col) > 0)
             .select(F.col(text_col).alias("_text"), longest.alias("_longest"))
             .select("_text", F.inline(_pieces("_text", F.col("_longest"))))
             .join(sized_broadcast(names), "name")
             .groupBy("_text").agg(F.collect_list(F.struct("first", "last", "name")).alias("_all")))

    def whole(one: Column) -> Column:
        return ~F.exists("_all", lambda other: (
            (other["first"] <= one["first"]) & (other["last"] >= one["last"])
            & (other["last"] - other["first"] > one["last"] - one["first"])))

    kept = found.select("_text", F.array_distinct(
        F.transform(F.filter("_all", whole), lambda one: one["name"])).alias("names"))
    return texts.join(kept, texts[text_col] == kept["_text"], "left").drop("_text")


def _jobs_per_name(jobs: DataFrame, status: str, names: DataFrame) -> DataFrame:
    """``(name, num_jobs)`` over the jobs of one location status; the null name for no name.

    Jobs are counted per location text first, so each text is searched once.
    """
    texts = (jobs.where(F.col("location_status") == status)
             .groupBy("job_location").agg(F.count("*").alias("_jobs")))
    return (named_in(texts, "job_location", names)
            .select("_jobs", F.explode_outer("names").alias("name"))
            .groupBy("name").agg(F.sum("_jobs").alias("num_jobs")))


def named_city_jobs(jobs: DataFrame, city_population: DataFrame) -> DataFrame:
    """Jobs whose location the gazetteer lacks, per listed city that the text names.

    A job counts for each city it names. Country and rank are those of the city's
    listing row with the smallest rank.
    """
    cities = (city_population.select(lookup_key("city").alias("name"), "rank",
                                     lookup_key("country").alias("country"))
              .where(F.col("name") != "").groupBy("name")
              .agg(F.min(F.struct("rank", "country")).alias("_listed")))
    return (_jobs_per_name(jobs, UNKNOWN, cities.select("name")).join(cities, "name")
            .select(F.col("name").alias("city"), "_listed.country", "_listed.rank", "num_jobs"))


def remote_job_countries(jobs: DataFrame, city_population: DataFrame) -> DataFrame:
    """Remote jobs per country that their location text names.

    A job counts for each country it names; jobs that name none form the null row.
    """
    countries = (city_population.select(lookup_key("country").alias("name"))
                 .where(F.col("name") != "").distinct())
    return (_jobs_per_name(jobs, REMOTE, countries)
            .select(F.col("name").alias("country"), "num_jobs"))
