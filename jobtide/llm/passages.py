"""Removal of passages that other documents hold already, by content-defined chunking.

A gear hash rolls over the UTF-8 bytes of every text; a chunk ends where the hash falls
below a threshold. The hash forgets all but the last 16 bytes, so the same passage is cut
at the same places wherever it stands, whatever was inserted before it. Chunks are 24
bytes on average, so a passage of some fifty words holds several whole ones.

Common phrases fill single chunks, so chunks are compared in series: from each chunk on,
as many as make 100 characters. A series goes if a document with a smaller id has it in
one piece. Whatever is removed thus stands, 100 characters or more in a row, in one earlier
document, however many short phrases a large corpus repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.components import HOT_SHARE
from jobtide.session import stored

CHUNK_BYTES = 24
LEAST_CHARS = 100
GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, dtype=np.uint16)


def cut_points(data: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Ends of the chunks of some UTF-8 bytes, in order; the last is the length."""
    # Sum of gear[byte] << age over the last 16 bytes; older ones leave the 16 bits.
    rolling = GEAR[data]
    for age in (1, 2, 4, 8):
        rolling[age:] += rolling[:-age] << np.uint16(age)
    ends = np.flatnonzero(rolling < (1 << 16) // chunk_bytes) + 1
    ends = ends[ends < len(data)]
    ends = ends[(data[ends] & 0xC0) != 0x80]  # never within a character
    return np.append(ends, len(data))


def series_of_chunks(chars: np.ndarray, least_chars: int = LEAST_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """First and last boundary of the shortest series with ``least_chars`` from each chunk on.

    ``chars`` has the start of every chunk and the end of the last. The text's end closes
    a series too, so that a copied end goes whole.
    """
    stop = np.searchsorted(chars, chars[:-1] + least_chars)
    first = np.flatnonzero(stop < len(chars))
    stop = stop[first]
    if len(first) and stop[-1] < len(chars) - 1:
        last = np.searchsorted(chars, chars[-1] - least_chars, "right") - 1
        first, stop = np.append(first, last), np.append(stop, len(chars) - 1)
    return first, stop


def series_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 chunk_bytes: int = CHUNK_BYTES, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(doc_id, version, digest, start, size)`` of every series of chunks, in characters.

    ``version`` tells different texts under one id apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(2)):
                data = text.as_py().encode()
                raw = np.frombuffer(data, np.uint8)
                ends = np.append(0, cut_points(raw, chunk_bytes))
                chars = np.append(0, np.cumsum((raw & 0xC0) != 0x80))[ends]
                first, stop = series_of_chunks(chars, least_chars)
                if not len(first):
                    continue
                digests = np.fromiter((xxhash.xxh64_intdigest(data[a:b]) for a, b in
                                       zip(ends[first].tolist(), ends[stop].tolist())),
                                      np.uint64, len(first))
                same = pa.array(np.full(len(first), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), batch.column(1).take(same),
                     pa.array(digests.view(np.int64)), pa.array(chars[first].astype(np.int32)),
                     pa.array((chars[stop] - chars[first]).astype(np.int32))],
                    ["doc_id", "version", "digest", "start", "size"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.hash(text_col).alias("version"),
                        F.col(text_col).alias("text"))
            .where(F.col("doc_id").isNotNull() & (F.length("text") >= least_chars))
            .mapInArrow(run, f"doc_id {kind}, version int, digest long, start int, size int"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_chars: int = LEAST_CHARS,
                      chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(doc_id, version, start, size, first_doc_id)`` of every passage to remove, in characters.

    ``first_doc_id`` is the smallest id that has a series of the passage. The document with
    the smallest id keeps a series, and repeats within one document stay. Texts with equal
    ids do not take passages from each other; ``version`` is the hash of the text meant.
    Rows without an id and null or short texts have no passages.
    """
    series = stored(series_table(docs, id_col, text_col, chunk_bytes, least_chars), "series")
    repeated = stored(series.groupBy("digest")
                      .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"),
                           F.count("*").alias("copies"))
                      .where(F.col("first_doc_id") < F.col("last")).drop("last"), "repeated-series")
    # Series with very many copies, at most 1 / HOT_SHARE of them, are looked up by broadcast.
    hot = F.col("copies") > series.count() * HOT_SHARE
    often = F.broadcast(repeated.where(hot))
    found = (series.join(often, "digest")
             .unionByName(series.join(often, "digest", "left_anti")
                          .join(repeated.where(~hot), "digest"))
             .where(F.col("doc_id") > F.col("first_doc_id")))
    # Series that touch or overlap are one passage.
    text = Window.partitionBy("doc_id", "version").orderBy("start", "size")
    reached = F.max(F.col("start") + F.col("size")).over(
        text.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1))
            .withColumn("passage", F.sum("new").over(text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "version", "passage")
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("stop"),
                 F.min("first_doc_id").alias("first_doc_id"))
            .select("doc_id", "version", "start", (F.col("stop") - F.col("start")).alias("size"),
                    "first_doc_id"))


def without_spans(text: str, spans: str) -> F.Column:
    """The text without its ``(start, size)`` spans, which are sorted and apart."""
    size = F.size(spans)
    kept = F.transform(F.sequence(F.lit(0), size), lambda i: F.substring(
        F.col(text),
        F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["start"] + F.get(spans, i - 1)["size"]) + 1,
        F.when(i == size, F.length(text)).otherwise(F.get(spans, i)["start"])
        - F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["start"] + F.get(spans, i - 1)["size"])))
    return F.array_join(kept, "")


def shortened_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(doc_id, text, removed)`` for each row of ``docs`` that loses a passage.

    ``text`` is what is left and ``removed`` lists ``(start, size, first_doc_id)`` in
    order. Documents that are not in the result stay as they are.
    """
    spans = stored(
        repeated_passages(docs, id_col, text_col, least_chars).groupBy("doc_id", "version").agg(
            F.sort_array(F.collect_list(F.struct("start", "size", "first_doc_id"))).alias("removed")),
        "passages")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.hash(text_col).alias("version"))
    return (texts.join(spans, ["doc_id", "version"]).where(F.col("text").isNotNull())
            .select("doc_id", without_spans("text", "removed").alias("text"), "removed"))
