"""Location standardisation by joining free text to a place gazetteer.

The gazetteer maps a lower-case query text to an English address such as
``Ward 3, A City, Region, B``. A posting's location is first triaged (missing,
remote or to be looked up), then looked up by its key form (lower case,
surrounding blanks removed), and the address is parsed into city and country.

The gazetteer is a dimension table of fixed size, so it is parsed once and
broadcast after a row-count check; every posting row then resolves with a hash
probe on its own executor. Postings are never shuffled on their location,
whose popularity is steeply skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.locations import (
    LOOKUP, RESOLVED, UNKNOWN, address_parts, city_from_parts, country_from_parts,
    has_settlement_word, triage_status)
from jobtide.functions.text import lookup_key
from jobtide.session import sized_broadcast


def _with_parts(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.select("query", "address", address_parts("address").alias("_parts"))


def parse_address(gazetteer: DataFrame) -> DataFrame:
    """City and country of every gazetteer address, letter case as written."""
    parts = F.col("_parts")
    return _with_parts(gazetteer).select("query", city_from_parts(parts).alias("city"),
                                         country_from_parts(parts).alias("country"))


def string_tests(gazetteer: DataFrame) -> DataFrame:
    """Per address: number of comma parts, first and last part, settlement word test."""
    parts = address_parts("address")
    return gazetteer.select(
        "query",
        F.size(F.split("address", ",")).cast("int").alias("n_parts"),
        F.element_at(parts, 1).alias("first_part"),
        F.element_at(parts, -1).alias("last_part"),
        F.exists(F.split("address", ","), has_settlement_word).alias("has_keyword"))


def resolved_places(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer keyed by query, with the lower-cased city and country of its address."""
    parts = F.col("_parts")
    return _with_parts(gazetteer).select(
        F.col("query").alias("_gaz_query"), F.col("address").alias("_gaz_address"),
        F.lower(city_from_parts(parts)).alias("_gaz_city"),
        F.lower(country_from_parts(parts)).alias("_gaz_country"))


def resolve_locations(df: DataFrame, location_col: str, gazetteer: DataFrame,
                      city_col: str = "resolved_city", country_col: str = "resolved_country",
                      status_col: str = "location_status",
                      address_col: str | None = None) -> DataFrame:
    """Add status, city and country for the text in ``location_col``.

    Status is ``missing`` or ``remote`` from triage, otherwise ``resolved``
    when the key form matches a gazetteer query and ``unknown`` when not.
    City and country are lower-cased and null unless resolved. Row count and
    order of the input are kept (a left join on a unique gazetteer key).
    """
    places = sized_broadcast(resolved_places(gazetteer))
    triaged = df.withColumn("_triage", triage_status(location_col)).withColumn(
        "_lk", F.when(F.col("_triage") == LOOKUP, lookup_key(location_col)))
    joined = triaged.join(places, F.col("_lk") == F.col("_gaz_query"), "left")
    status = (F.when(F.col("_triage") != LOOKUP, F.col("_triage"))
              .when(F.col("_gaz_query").isNotNull(), F.lit(RESOLVED))
              .otherwise(F.lit(UNKNOWN)))
    out = (joined.withColumn(city_col, F.col("_gaz_city"))
           .withColumn(country_col, F.col("_gaz_country"))
           .withColumn(status_col, status))
    if address_col:
        out = out.withColumn(address_col, F.col("_gaz_address"))
    return out.drop("_triage", "_lk", "_gaz_query", "_gaz_address", "_gaz_city",
                    "_gaz_country")


def triage_locations(postings: DataFrame) -> DataFrame:
    """Per distinct location text (null included): missing, remote or lookup."""
    return (postings.select("location").distinct()
            .select("location", triage_status("location").alias("location_status")))


def gazetteer_lookup(postings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per distinct location needing a lookup: its gazetteer address or null."""
    texts = (postings.select("location").where(F.col("location").isNotNull()).distinct()
             .where(triage_status("location") == LOOKUP))
    gaz = sized_broadcast(gazetteer.select(F.col("query").alias("_q"), "address"))
    return (texts.join(gaz, lookup_key("location") == F.col("_q"), "left")
            .select("location", "address"))


def location_map(postings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each distinct lower-cased posting location resolved once.

    Texts that differ only in letter case share one row; surrounding blanks
    are kept in ``job_location`` (they only drop for the lookup itself).
    """
    texts = (postings.where(F.col("location").isNotNull())
             .select(F.lower("location").alias("job_location")).distinct())
    return resolve_locations(texts, "job_location", gazetteer).select(
        "job_location", "location_status", "resolved_city", "resolved_country")


def join_location_map(postings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every posting row with the location map's status, city and country.

    Equal to a left join of the rows to :func:`location_map` on the
    lower-cased location, but each row resolves against the broadcast
    gazetteer in place, so the skewed location column is never shuffled.
    A null location has no map row and gets nulls.
    """
    resolved = resolve_locations(postings.select("id", "fetch_id", "location"), "location",
                                 gazetteer)
    has_text = F.col("location").isNotNull()
    return resolved.select(
        "id", "fetch_id", "location",
        F.when(has_text, F.col("location_status")).alias("location_status"),
        F.when(has_text, F.col("resolved_city")).alias("resolved_city"),
        F.when(has_text, F.col("resolved_country")).alias("resolved_country"))


def _population_headers(city_population: DataFrame) -> DataFrame:
    from jobtide.operators.cleaning import lowercase_headers
    return lowercase_headers(city_population)


def population_location(city: str = "city", country: str = "country"):
    """``city, country`` of a listing row, lower-cased, inner and outer blanks kept."""
    return F.lower(F.concat(F.col(city), F.lit(", "), F.col(country)))


def clean_population(city_population: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Listing rows resolved by their ``city, country`` text; unmatched rows dropped.

    City, country and type are lower-cased (not trimmed), numbers kept, and
    ``growthRate`` renamed ``growthrate``. A pair listed under several ranks
    keeps every row.
    """
    pop = _population_headers(city_population).withColumn("location", population_location())
    places = sized_broadcast(resolved_places(gazetteer))
    joined = pop.join(places, lookup_key("location") == F.col("_gaz_query"), "inner")
    return joined.select(
        "population", "pop2024", "pop2023", F.lower("city").alias("city"),
        F.lower("country").alias("country"), "growthrate", F.lower("type").alias("type"),
        "rank", "location", F.col("_gaz_city").alias("resolved_city"),
        F.col("_gaz_country").alias("resolved_country"))


def clean_population_by_city(city_population: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Listing rows resolved by the bare city name, city and country overwritten.

    A bare name gives the gazetteer's one place for it, so a name listed in
    two countries maps both rows to the same place.
    """
    pop = _population_headers(city_population)
    places = sized_broadcast(resolved_places(gazetteer))
    joined = pop.join(places, lookup_key("city") == F.col("_gaz_query"), "inner")
    return joined.select(
        "population", "pop2024", "pop2023", F.col("_gaz_city").alias("city"),
        F.col("_gaz_country").alias("country"), "growthrate", F.lower("type").alias("type"),
        "rank")


def unresolved_posting_locations(postings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Key forms of posting locations that needed a lookup and found no entry.

    ``num_rows`` counts posting rows, repeats included. Counts are aggregated
    before the anti-join, so only distinct texts meet the gazetteer.
    """
    gaz = sized_broadcast(gazetteer.select(F.col("query").alias("location")))
    return (postings.where(triage_status("location") == LOOKUP)
            .groupBy(lookup_key("location").alias("location"))
            .agg(F.count("*").alias("num_rows"))
            .join(gaz, "location", "left_anti")
            .select(F.lit("posting").alias("origin"), "location", "num_rows"))


def unresolved_population_locations(city_population: DataFrame,
                                    gazetteer: DataFrame) -> DataFrame:
    """Key forms of listing ``city, country`` texts without a gazetteer entry."""
    gaz = sized_broadcast(gazetteer.select(F.col("query").alias("location")))
    pop = _population_headers(city_population)
    return (pop.groupBy(lookup_key(population_location()).alias("location"))
            .agg(F.count("*").alias("num_rows"))
            .where(F.col("location").isNotNull())
            .join(gaz, "location", "left_anti")
            .select(F.lit("population").alias("origin"), "location", "num_rows"))


def unresolved_locations(postings: DataFrame, city_population: DataFrame,
                         gazetteer: DataFrame) -> DataFrame:
    """Distinct key forms that needed a lookup and found no gazetteer entry,
    from postings (``posting``) and from the listing (``population``)."""
    return unresolved_posting_locations(postings, gazetteer).unionByName(
        unresolved_population_locations(city_population, gazetteer))


def largest_per_city(clean_pop: DataFrame) -> DataFrame:
    """The most populous listing row per resolved pair, ties to the smallest rank."""
    w = Window.partitionBy("resolved_city", "resolved_country").orderBy(
        F.col("population").desc_nulls_last(), F.col("rank").asc_nulls_last())
    return (clean_pop.withColumn("_n", F.row_number().over(w)).where("_n = 1")
            .select("resolved_city", "resolved_country", "rank", "population"))


def join_map_population(loc_map: DataFrame, clean_pop: DataFrame) -> DataFrame:
    """Resolved map rows with every listing row of their pair, or null if none."""
    pop = sized_broadcast(clean_pop.select("resolved_city", "resolved_country", "rank",
                                           "population"))
    return (loc_map.where(F.col("location_status") == RESOLVED)
            .join(pop, ["resolved_city", "resolved_country"], "left")
            .select("job_location", "resolved_city", "resolved_country", "rank", "population"))


# Widest edit distance the fuzzy matcher supports; candidate generation
# deletes up to this many characters from each side.
MAX_FUZZY_DISTANCE = 2


def _deletion_variants(text: Column, max_deletes: int) -> Column:
    """Every distinct string made by deleting up to ``max_deletes`` chars of ``text``.

    Two strings within Levenshtein distance ``k`` always share such a variant
    with at most ``k`` deletions on each side, so an equi-join on the variant
    finds every candidate pair without comparing all pairs. The variants are
    built as one array per row, so a row is read once and exploded once.
    """
    def drop_each(s: Column) -> Column:
        n = F.char_length(s)
        positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(positions, lambda i: F.concat(
            F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.lit(1 << 30))))

    variants = F.array(text)
    for _ in range(max_deletes):
        variants = F.array_distinct(F.concat(variants, F.flatten(F.transform(variants,
                                                                            drop_each))))
    return variants


def fuzzy_location_match(unmatched: DataFrame, gazetteer: DataFrame,
                         max_distance: int = MAX_FUZZY_DISTANCE) -> DataFrame:
    """Nearest gazetteer query within ``max_distance`` edits of each unmatched text.

    Candidates come from a join on shared deletion variants (exact for the
    bound), restricted by length first, since strings whose lengths differ by
    more than ``max_distance`` cannot be that close. The gazetteer's variants
    are broadcast when their count is within the broadcast bound, so the
    unmatched side is never shuffled on a (possibly hot) variant. Each
    candidate pair is scored with Spark's Levenshtein distance in code
    points; the closest query wins, ties to the smallest query in character
    order, through one partially aggregated minimum per text. The length
    bounds are scalar subqueries; an empty gazetteer gives null bounds and
    so no rows.
    """
    lo = gazetteer.agg(F.min(F.char_length("query"))).scalar() - max_distance
    hi = gazetteer.agg(F.max(F.char_length("query"))).scalar() + max_distance
    texts = (unmatched.select("location").where(F.col("location").isNotNull()).distinct()
             .where(F.char_length("location").between(lo, hi)))
    left = texts.select("location",
                        F.explode(_deletion_variants(F.col("location"), max_distance))
                        .alias("_variant"))
    right = sized_broadcast(gazetteer.where(F.col("query").isNotNull()).select(
        "query", "address",
        F.explode(_deletion_variants(F.col("query"), max_distance)).alias("_variant")))
    best = (left.join(right, "_variant")
            .select("location", "query", "address",
                    F.levenshtein("location", "query", max_distance).cast("int")
                    .alias("distance"))
            .where(F.col("distance").between(0, max_distance))
            .groupBy("location")
            .agg(F.min(F.struct("distance", "query", "address")).alias("_best")))
    return best.select("location", "_best.query", "_best.distance", "_best.address")

