"""Near-duplicate documents by SimHash, searched with Golay-code keys.

A document's fingerprint has 64 bits; a bit is set when more than half of the
document's word shingles have it set in their hash. Documents whose fingerprints
differ in at most four bits are linked, and so are all that links connect.

The search never compares all pairs. The 64 bits form three segments (22, 21 and
21 bits), each read as a word of the perfect binary Golay code (23 bits, every word
is within three bits of exactly one codeword). The codewords met when at most one
bit of a segment is flipped (six at most) are its keys: segments that differ in one
or two bits have a key in common. Four differing bits can spread in two ways only:

* one segment is equal, and then another differs in at most two bits: join on the
  equal segment and a codeword of the other;
* every segment differs, so two of them in exactly one bit and the third in at most
  two: join on a codeword of each of the two and on one of three seven-bit pieces of
  the third, one of which must be equal.

Equal fingerprints are one row from the start. Within a key, rows are first checked
against the key's least fingerprint only; pairs are formed just between rows that
those links leave in different components, so a large family of copies costs as
many comparisons as it has members, not their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.components import connected_components, lookup_join
from jobtide.session import stored

MAX_BITS = 4
SHINGLE_WORDS = 4
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # (shift, width)
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the (23, 12) Golay code.
GENERATOR = 0b101011100011
SPACES = b"\x09\x0a\x0b\x0c\x0d"
LOWER_AND_BLANK = bytes(32 if b in SPACES else b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, 0 for a text without words."""
    words = (text or "").encode().translate(LOWER_AND_BLANK).split()
    if not words:
        return 0
    # Shingles are slices of the words joined by single blanks.
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle_words + 1)
    ends = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in
                          zip(starts[:count].tolist(), ends.tolist())), np.uint64, count)
    # Add bits as eight byte-wide counters a word, in runs too short to overflow.
    votes = np.zeros(64, np.int64)
    lanes = np.uint64(0x0101010101010101)
    for bit in range(8):
        part = (hashes >> np.uint64(bit)) & lanes
        runs = np.add.reduceat(part, np.arange(0, count, 255))
        votes[bit::8] = runs.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    bits = np.packbits(votes * 2 > count, bitorder="little")
    return int(bits.view(np.int64)[0])


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)``: one signed 64-bit fingerprint for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             ["doc_id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {kind}, fp long"))


@lru_cache(maxsize=1)
def codeword_table() -> np.ndarray:
    """Index of the codeword within three bits of every 23-bit word."""
    data = np.arange(4096, dtype=np.int64)
    codewords = np.zeros(4096, np.int64)
    for bit in range(12):
        codewords ^= ((data >> bit) & 1) * (GENERATOR << bit)
    one = 1 << np.arange(23)
    two = [a | b for i, a in enumerate(one) for b in one[:i]]
    three = [a | b | c for i, a in enumerate(one) for j, b in enumerate(one[:i]) for c in one[:j]]
    table = np.empty(1 << 23, np.int16)
    for error in (0, *one, *two, *three):
        table[codewords ^ error] = data
    return table


def golay_keys(segment: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indexes within reach of each segment, as (row numbers, indexes).

    Column 0 of the neighbourhood is the segment's own codeword; it comes first.
    """
    near = np.concatenate(([0], 1 << np.arange(width)))
    found = np.sort(codeword_table()[segment[:, None] ^ near], axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    rows = np.nonzero(new)[0]
    return rows, found[new].astype(np.int64)


def search_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, 64-bit keys); fingerprints within four bits share a key."""
    bits = fps.view(np.uint64)
    segs = [((bits >> np.uint64(s)) & np.uint64((1 << w) - 1)).astype(np.int64)
            for s, w in SEGMENTS]
    own = [codeword_table()[s].astype(np.int64) for s in segs]
    near = [golay_keys(s, w) for s, (_, w) in zip(segs, SEGMENTS)]
    rows, keys = [], []

    def emit(kind: int, at: np.ndarray, value: np.ndarray) -> None:
        rows.append(at)
        keys.append((np.int64(kind) << np.int64(40)) | value)

    for i in range(3):
        for j in range(3):
            if i != j:
                at, word = near[j]
                emit(i * 3 + j, at, (segs[i][at] << 12) | word)
    for third in range(3):
        i, j = (k for k in range(3) if k != third)
        # One bit apart: each side's own codeword is among the other's keys.
        pairs = [(near[i][0], (near[i][1] << 12) | own[j][near[i][0]]),
                 (near[j][0], (own[i][near[j][0]] << 12) | near[j][1])]
        at, value = np.unique(np.concatenate([(a << 24) | v for a, v in pairs])), None
        at, value = at >> 24, at & 0xFFFFFF
        for piece in range(3):
            part = (segs[third][at] >> (7 * piece)) & (0xFF if piece == 2 else 0x7F)
            emit(9 + third * 3 + piece, at, (value << 8) | part)
    return np.concatenate(rows), np.concatenate(keys)


def keyed(prints: DataFrame) -> DataFrame:
    """``(key, fp)`` rows of distinct fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(fps), 4096):
                part = fps[at:at + 4096]
                rows, keys = search_keys(part)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])],
                                                 ["key", "fp"])

    return prints.select("fp").mapInArrow(run, "key long, fp long")


def close(a: str, b: str, max_bits: int) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits``.

    Every pair within ``max_bits`` is in one component of the returned links; not
    every such pair is a row.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    group = Window.partitionBy("key")
    shared = stored(keyed(prints)
                    .select("key", "fp", F.min("fp").over(group).alias("first"),
                            F.max("fp").over(group).alias("last"))
                    .where(F.col("first") != F.col("last")).drop("last"), "shared-keys")
    stars = stored(shared.where((F.col("fp") != F.col("first")) & close("fp", "first", max_bits))
                   .select(F.col("fp").alias("a"), F.col("first").alias("b")).distinct(), "stars")
    known = connected_components(stars)
    members = stored(shared.select("key", "fp").join(known, F.col("fp") == F.col("id"), "left")
                     .select("key", "fp", F.coalesce("component", "fp").alias("part")), "members")
    mixed = (members.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"))
             .where(F.col("low") != F.col("high")).select("key"))
    open_rows = stored(members.join(mixed, "key", "left_semi"), "open-keys")
    other = open_rows.select("key", F.col("fp").alias("b"), F.col("part").alias("other"))
    pairs = (open_rows.withColumnRenamed("fp", "a").join(other, "key")
             .where((F.col("part") < F.col("other")) & close("a", "b", max_bits))
             .select("a", "b").distinct())
    return stars.unionByName(pairs)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the least id reachable over links of at most ``max_bits``
    differing bits. Texts that are null, empty or without a word have fingerprint 0
    and are linked like any other. Repeated rows stay repeated. A row without an id
    keeps its place, takes part in links and gets its group's component, which is
    null if no member has an id. Other columns are not read.
    """
    prints = stored(document_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    least = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-prints")
    parts = connected_components(fingerprint_links(least, max_bits))
    joined = stored(least.join(parts, F.col("fp") == F.col("id"), "left")
                    .select("fp", "least", F.coalesce("component", "fp").alias("part")), "parts")
    firsts = joined.groupBy("part").agg(F.min("least").alias("component_id"))
    named = lookup_join(joined, firsts, "part").select("fp", "component_id")
    return lookup_join(prints, named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the least id of every group; documents without an id all stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    copies = groups.where(F.col("doc_id") != F.col("component_id")) \
        .select(F.col("doc_id").alias("_copy_id"))
    return docs.join(copies, docs[id_col] == copies["_copy_id"], "left_anti")
