"""Removal of runs of lines that the corpus holds already, in column expressions only.

Documents are cut into chunks of lines. A rolling hash over each two neighbouring lines decides
whether a cut falls between them, so copies of a passage are cut alike whatever stands around
them. Chunks that occur again are joined to their neighbours wherever most of their copies have
that neighbour too. That depends on the two chunks alone, so copies also form the same runs.

Of each run of two or more lines the first copy, by document id and line, stays whole, and the
others go. Runs never overlap, so no removal touches a copy that another one relies on. Single
repeated lines stay. Blank lines belong to the line before them: they neither make a run nor
part one.

Candidates are found by digest, in rows of a few bytes. Only their text is then grouped,
and the text itself is the key: that compares the bytes, so a chance equality of digests
removes nothing, and copies within a task are one row before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.components import lookup_join
from jobtide.session import stored

BLANKS = " \t\r\n"
# A line feed before a line that is not blank.
LINE_END = r"\n(?=[ \t\r]*[^ \t\r\n])"
# One in so many places between two lines is no cut. A passage is only found whole if cuts fall
# at both its ends, so they have to be frequent.
UNCUT_ONE_IN = 64
# Bitmaps of 4 KB that mark the documents a join needs: 4 MB, whatever the corpus.
BITMAPS = 1024
BITS = 1 << 15


def with_any(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` may be in ``wanted``; all that are in it stay.

    Ids are marked by hash in broadcast bitmaps, so documents that a following join
    would drop never reach its shuffle. Few others pass until some ten million are wanted.
    """
    code = F.xxhash64("doc_id")
    bitmap, bit = F.pmod(code, F.lit(BITMAPS)), F.pmod(F.shiftright(code, 10), F.lit(BITS))
    marks = (wanted.select(bitmap.alias("_map"), bit.alias("_bit")).repartition("_map")
             .groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))),
                  16, 10).cast("int")
    marked = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]),
                                          (F.pmod(bit, F.lit(8)) + 1).cast("int"))) != 0
    return (docs.withColumn("_map", bitmap).join(F.broadcast(marks), "_map").where(marked)
            .select(*docs.columns))


def trimmed(line: Column) -> Column:
    return F.rtrim(line, F.lit(BLANKS))


def line_chunks(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, end, digest, next_end, pair)`` of every chunk, from ``(doc_id, lines)``.

    Lines count from 0 and ``end`` is the line after the chunk. ``pair`` is the digest of the
    chunk and the next one, null for the last; a blank first line is in no chunk.
    """
    hashes = docs.select("doc_id", F.transform("lines", lambda line: F.when(
        trimmed(line) != "", F.xxhash64(trimmed(line)))).alias("hashes"))

    def cut(i: Column) -> Column:
        before = F.get("hashes", i - 1)
        return before.isNull() | (F.pmod(F.xxhash64(before, F.get("hashes", i)), F.lit(UNCUT_ONE_IN)) != 0)

    starts = F.filter(F.sequence(F.lit(0), F.size("hashes") - 1),
                      lambda i: F.get("hashes", i).isNotNull() & cut(i))
    bounds = hashes.select("doc_id", "hashes", starts.alias("starts"))

    def chunk(start: Column, j: Column) -> Column:
        end = F.coalesce(F.get("starts", j + 1), F.size("hashes"))
        return F.struct(start.alias("start"), end.alias("end"),
                        F.xxhash64(F.slice("hashes", start + 1, end - start)).alias("digest"))

    chunks = bounds.select("doc_id", F.transform("starts", chunk).alias("chunks"))
    following = lambda j: F.get("chunks", j + 1)
    return chunks.select("doc_id", F.inline(F.transform("chunks", lambda c, j: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), c["digest"].alias("digest"),
        following(j)["digest"].alias("next"), following(j)["end"].alias("next_end"),
        F.when(following(j).isNotNull(), F.xxhash64(c["digest"], following(j)["digest"])).alias("pair")))))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, end)`` of every run of lines that occurs again, by its digest."""
    chunks = stored(line_chunks(docs), "line-chunks")
    again = chunks.groupBy("digest").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    pairs = (chunks.where(F.col("pair").isNotNull()).groupBy("pair", "digest", "next")
             .agg(F.count("*").alias("both")).where(F.col("both") > 1))
    # Neighbours belong together if more than half the copies of the rarer one are neighbours.
    joined = (pairs.join(again, "digest")
              .join(again.select(F.col("digest").alias("next"), F.col("n").alias("next_n")), "next")
              .where(2 * F.col("both") > F.least("n", "next_n")).select("pair").distinct())
    long_ = chunks.where(F.col("end") - F.col("start") > 1)
    parts = (lookup_join(chunks.select("doc_id", "start", "next_end", "pair"), joined, "pair")
             .select("doc_id", "start", F.col("next_end").alias("end"), F.col("pair").alias("part"))
             .unionByName(long_.join(again, "digest", "left_semi")
                          .select("doc_id", "start", "end", F.col("digest").alias("part"))))
    # Parts that overlap are one run.
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") >= F.col("reached"), F.lit(True)).cast("int")
    runs = stored(parts.withColumn("reached", reached).withColumn("run", F.sum(opens).over(in_order))
                  .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                                F.bit_xor("part").alias("parts"))
                  .select("doc_id", "start", "end", F.xxhash64("parts", F.col("end") - F.col("start"))
                          .alias("digest")), "line-runs")
    twice = runs.groupBy("digest").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("digest")
    return lookup_join(runs, twice, "digest").select("doc_id", "start", "end")


def runs_to_remove(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, end)`` of every run whose text an earlier place holds as a run."""
    runs = stored(repeated_runs(docs), "repeated-runs")
    per_doc = runs.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    body = lambda r: F.array_join(F.transform(
        F.slice("lines", r["start"] + 1, r["end"] - r["start"]), trimmed), "\n")
    texts = (with_any(docs, runs).join(per_doc, "doc_id")
             .select("doc_id", F.explode(F.transform("runs", lambda r: F.struct(
                 r["start"].alias("start"), body(r).alias("text")))).alias("r"))
             .select(F.struct("doc_id", "r.start").alias("place"), "r.text"))
    first = texts.groupBy("text").agg(F.min("place").alias("place")).select("place.doc_id", "place.start")
    return runs.join(first, ["doc_id", "start"], "left_anti")


def shortened_documents(docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``(doc_id, text, lines_removed)`` for each row of ``docs`` that loses lines.

    Documents that are not in the result stay as they are. Lines end at line feeds, and
    white space at their ends is not compared. Rows with equal ids count as one document;
    rows without an id and null texts are left out.
    """
    lines = docs.select(F.col(id_col).alias("doc_id"), F.split(text_col, LINE_END).alias("lines")) \
        .where(F.col("doc_id").isNotNull() & F.col("lines").isNotNull())
    runs = stored(runs_to_remove(lines), "repeated-lines")
    per_doc = runs.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    gone = F.array_intersect(F.sequence(F.lit(0), F.size("lines") - 1), F.flatten(F.transform(
        "runs", lambda r: F.sequence(r["start"], r["end"] - 1))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = lambda places: F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")
    return (with_any(lines, runs).join(per_doc, "doc_id").select("doc_id", "lines", gone.alias("gone"))
            .where(F.size("gone") > 0)
            .select("doc_id", text(kept).alias("text"),
                    F.size(F.split(text("gone"), "\n")).alias("lines_removed")))
