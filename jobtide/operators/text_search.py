"""Finding jobs by words, and company names that share most of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators.cleaning import latest_per_key
from jobtide.session import sized_broadcast, stored

WORD = r"[\p{L}\p{Nd}\p{M}]+"
ALIKE = 0.5


def words_of(text: str | Column) -> Column:
    """The lower-cased runs of letters, digits and combining marks, repeats included."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def ranked_job_search(postings: DataFrame, searches: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` jobs for each ``search_query``, by how well title and description match.

    Scores are BM25 (k1 1.2, b 0.75), rounded to six decimals; equal ones are ordered by id.
    Only words that some search asks for leave the scan, counted per job, so the texts are
    never shuffled and a frequent word costs one row per job.
    """
    jobs = latest_per_key(postings.select("id", "role", "text", *schemas.DELIVERY_ORDER),
                          schemas.RAW_KEY, schemas.DELIVERY_ORDER)
    text = F.concat_ws(" ", "role", "text")
    asked = searches.select("search_query").distinct().select(
        "search_query", F.explode(F.array_distinct(words_of("search_query"))).alias("word"))
    words = asked.select("word").distinct()
    index = stored(jobs.select("id", words_of(text).alias("words"))
                   .select("id", F.size("words").cast("long").alias("length"),
                           F.explode_outer("words").alias("word"))
                   .join(sized_broadcast(words.withColumn("asked", F.lit(True))), "word", "left")
                   .withColumn("word", F.when(F.col("asked"), F.col("word")))
                   .groupBy("id", "length", "word").agg(F.count("*").alias("f")), "word-index")
    sizes = index.select("id", "length").distinct().agg(F.struct(
        F.count("*").alias("jobs"), F.avg("length").alias("mean_length"))).scalar()
    hits = index.where(F.col("word").isNotNull())
    held = hits.groupBy("word").agg(F.count("*").alias("d"))
    d, f = F.col("d"), F.col("f")
    score = (F.log(1 + (F.col("all.jobs") - d + 0.5) / (d + 0.5)) * 2.2 * f
             / (f + 1.2 * (0.25 + 0.75 * F.col("length") / F.col("all.mean_length"))))
    found = (hits.join(held, "word").withColumn("all", sizes).select("id", "word", score.alias("score"))
             .join(sized_broadcast(asked), "word")
             .groupBy("search_query", "id").agg(F.round(F.sum("score"), 6).alias("score")))
    best = Window.partitionBy("search_query").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("search_query", "rank", "id", "score"))


def company_aliases(postings: DataFrame, alike: float = ALIKE) -> DataFrame:
    """Pairs of company names whose shared words weigh more than ``alike`` of all their words.

    A word weighs ln(1 + names / names with it). Names are compared by their set of words, and
    only if they share one of their rarest words: those without which the rest of a name
    weighs too little to be alike. Each pair of sets meets at its rarest common word alone.
    """
    names = (postings.select(F.col("company_name").alias("name")).where(F.col("name").isNotNull())
             .distinct().withColumn("words", F.array_distinct(words_of("name")))
             .where(F.size("words") > 0))
    words = names.select("name", F.explode("words").alias("word"))
    total = names.agg(F.count("*")).scalar()
    weights = words.groupBy("word").agg(F.count("*").alias("d")) \
        .select("word", F.log(1 + total / F.col("d")).alias("weight"))
    # Words in the order of their weight, the rarest first.
    order = F.array_sort(F.collect_list(F.struct((-F.col("weight")).alias("less"), "word")))
    named = words.join(weights, "word").groupBy("name").agg(order.alias("words"))
    sets = stored(named.groupBy("words").agg(F.collect_list("name").alias("names")), "name-words")

    def weight(entries: Column) -> Column:
        return F.aggregate(entries, F.lit(0.0), lambda sum_, e: sum_ - e["less"])

    places = F.sequence(F.lit(1), F.size("words"))
    # A word is a key unless it and all that follow weigh too little to be alike.
    rest = weight(F.slice("words", F.col("place"), F.size("words")))
    keys = (sets.select("*", weight(F.col("words")).alias("all"), F.explode(places).alias("place"))
            .where(rest >= alike * F.col("all") * (1 - 1e-9))
            .select(F.col("words")[F.col("place") - 1].alias("key"), "words", "names", "all"))
    other = keys.select("key", *[F.col(c).alias(f"other_{c}") for c in ("words", "names", "all")])
    common = F.array_intersect("words", "other_words")
    shared = weight(common)
    similarity = F.round(shared / (F.col("all") + F.col("other_all") - shared), 6)
    different = (keys.join(other, "key").where(F.col("words") < F.col("other_words"))
                 .where(common[0] == F.col("key")).withColumn("similarity", similarity)
                 .where(F.col("similarity") > alike)
                 .select("names", "other_names", "similarity"))
    same = sets.where(F.size("names") > 1).select("names", F.col("names").alias("other_names"),
                                                  F.lit(1.0).alias("similarity"))
    pairs = (different.withColumn("same", F.lit(False)).unionByName(same.withColumn("same", F.lit(True)))
             .select("same", "similarity", F.explode("names").alias("a"), "other_names")
             .select("same", "similarity", "a", F.explode("other_names").alias("b"))
             .where(~F.col("same") | (F.col("a") < F.col("b"))))
    return pairs.select(F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b"), "similarity")
