"""Alignment of two tokenizers' tokens over the same texts.

A model that takes over another one's embeddings, or learns from its outputs, has to know
which tokens of the two vocabularies cover the same text. Both tokenizers cut a text into
byte ranges; wherever two ranges end at the same byte, a group of tokens ends. Tokens of one
group are linked, and a pair of ids that many documents link is a good translation.

Groups are found by pointer jumping: every token points to the farthest-right token that it
overlaps, and all pointers are doubled together until they rest on the last token of their
group. No token of either vocabulary crosses a single blank between two words, so a word's
alignment is the same everywhere: each task aligns the distinct words of some texts once and
adds them up for each document.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.session import sized_broadcast, stored

# Texts aligned at a time, in bytes.
SLICE_BYTES = 3 << 20
WORD_BOUNDARY = re.compile(r"(?<=[!-~\w]) (?=[!-~\w])")
# Rows sent back at a time; a row holds about five times its text.
ROWS_OUT = 256
# Distinct words joined into one text to encode.
RUN_WORDS = 64
BLANK = "▁"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


@dataclass
class Vocabulary:
    """A tokenizer: texts to ids, and the bytes that each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: pa.BinaryArray


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte.

    Printable bytes of Latin-1 stand for themselves, the others for the letters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """Read a byte-level ``.json`` tokenizer or a sentencepiece ``.model``.

    Either puts one blank before a text: the library does it for a ``.model`` file, this
    function for a ``.json`` file. Names of special tokens inside texts are plain text.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        values = [bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p))
                  else p.replace(BLANK, " ").encode() for p in pieces]
        return Vocabulary(lambda texts: model.encode(texts, num_threads=1),
                          pa.array(values, pa.binary()))
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    letters = byte_letters()
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    values = [bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode()
              for t in tokens]
    return Vocabulary(
        lambda texts: [e.ids for e in tokenizer.encode_batch_fast(
            [" " + t for t in texts], add_special_tokens=False)],
        pa.array(values, pa.binary()))


def offsets(array: pa.Array) -> np.ndarray:
    """Where each value of a string or binary array begins, and where the last one ends."""
    return np.frombuffer(array.buffers()[1], np.int32)[array.offset:array.offset + len(array) + 1]


def spread(counts: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each count n, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def last_overlapping(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For every token the last token of its group, A's tokens counted before B's.

    Each token first points to the token of the other side that holds its last byte, if
    that one reaches farther; of two that end together, B's is the last.
    """
    n_a = len(ends_a)
    over_a = n_a + np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    own_b = np.arange(n_a, n_a + len(ends_b))
    last = np.concatenate([over_a, np.where(ends_a[over_b] > ends_b, over_b, own_b)])
    while not np.array_equal(last, further := last[last]):
        last = further
    return last


@dataclass
class AlignedWords:
    """Alignments of distinct words; words that the tokenizers do not give back are empty."""

    sound: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.StringArray
    # Linked id pairs: those of word i begin at first_pair[i].
    first_pair: np.ndarray
    pair: np.ndarray
    pair_links: np.ndarray


def encode_words(words: list[str], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All words' ids, one word after the other, and the number of ids of each word.

    Words are encoded in runs joined by blanks, which is faster than one by one. The bytes of
    the tokens tell the words apart; a run that doesn't come apart is encoded word by word.
    """
    size = np.diff(offsets(vocab.token_bytes))
    runs = [words[i:i + RUN_WORDS] for i in range(0, len(words), RUN_WORDS)]
    ids, counts = [], []
    for run, tokens in zip(runs, vocab.encode([" ".join(run) for run in runs])):
        found = np.array(tokens, np.int64)
        ends = np.cumsum(size[found])
        word_ends = np.cumsum([len(w.encode()) + 1 for w in run])
        at = np.searchsorted(ends, word_ends)
        apart = (len(ends) and ends[-1] == word_ends[-1] and np.array_equal(ends[at], word_ends)
                 and all(w == w.strip() for w in run))
        if apart:
            count = np.diff(at + 1, prepend=0)
        else:
            alone = vocab.encode(run)
            count = np.array([len(t) for t in alone])
            found = np.array([i for t in alone for i in t], np.int64)
        ids.append(found)
        counts.append(count)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(ids or none), np.concatenate(counts or none)


def distinct_in_groups(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """(group, id, occurrences) of the distinct ids of each group, in order of groups."""
    code, n = np.unique(group.astype(np.int64) << 32 | ids, return_counts=True)
    return code >> 32, code & 0xFFFFFFFF, n


def align_words(words: list[str], a: Vocabulary, b: Vocabulary) -> AlignedWords:
    """Align both tokenizers' tokens within each word, taken with one blank before it."""
    texts = pa.array([" " + w for w in words], pa.string()).cast(pa.binary())
    sides = []
    sound = np.ones(len(words), bool)
    for vocab in (a, b):
        ids, count = encode_words(words, vocab)
        found = vocab.token_bytes.take(pa.array(ids))
        places = offsets(found)[np.concatenate([[0], np.cumsum(count)])]
        joined = pa.Array.from_buffers(pa.binary(), len(words), [
            None, pa.py_buffer(places.astype(np.int32)), found.buffers()[2]])
        sound &= pc.equal(joined, texts).to_numpy(zero_copy_only=False)
        sides.append((ids, np.repeat(np.arange(len(words)), count), np.diff(offsets(found))))
    sides = [tuple(part[sound[word]] for part in (ids, word, size)) for ids, word, size in sides]
    (ids_a, word_a, size_a), (ids_b, word_b, size_b) = sides
    n_a, n_b = (np.bincount(word, minlength=len(words)) for word in (word_a, word_b))

    last = last_overlapping(np.cumsum(size_a), np.cumsum(size_b))
    ends, group = np.unique(last, return_inverse=True)
    group_a, group_b = group[:len(ids_a)], group[len(ids_a):]
    word_of_group = word_b[ends - len(ids_a)]
    n_groups = np.bincount(word_of_group, minlength=len(words))

    # Ids as text, A's before B's within a group, each with the mark that follows it.
    place = np.concatenate([group_a * 2, group_b * 2 + 1])
    order = np.argsort(place, kind="stable")
    place, ids = place[order], np.concatenate([ids_a, ids_b])[order]
    step = np.append(place[1:], -1) - place
    mark = np.where(step == 0, 0, np.where((step == 1) & (place % 2 == 0), 1, 2))
    marked = marked_ids(max(len(a.token_bytes), len(b.token_bytes))).take(pa.array(ids * 3 + mark))
    word_ends = offsets(marked)[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    groups = pa.Array.from_buffers(pa.string(), len(words), [
        None, pa.py_buffer(word_ends.astype(np.int32)), marked.buffers()[2]])

    # All pairs within a group, from its distinct ids.
    g_a, id_a, times_a = distinct_in_groups(group_a, ids_a)
    g_b, id_b, times_b = distinct_in_groups(group_b, ids_b)
    per_group = np.bincount(g_b, minlength=len(ends))
    partners = per_group[g_a]
    at_b = np.repeat((np.cumsum(per_group) - per_group)[g_a], partners) + spread(partners)
    pair = np.repeat(id_a, partners) << 32 | id_b[at_b]
    pairs_of_word = np.bincount(np.repeat(word_of_group[g_a], partners), minlength=len(words))
    return AlignedWords(sound, n_a, n_b, n_groups, groups,
                        np.concatenate([[0], np.cumsum(pairs_of_word)]), pair,
                        np.repeat(times_a, partners) * times_b[at_b])


@lru_cache(maxsize=2)
def marked_ids(n: int) -> pa.StringArray:
    """Every id in decimal, followed by each mark between ids, sides and groups."""
    return pa.array([f"{i}{mark}" for i in range(n) for mark in ",|;"])


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts with about ``size`` bytes of text each."""
    part = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()) // size
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def align_texts(texts: list[str], a: Vocabulary, b: Vocabulary) -> list[pa.Array]:
    """Columns ``n_a, n_b, n_groups, n_links, groups, pairs, pair_links`` of some texts."""
    split = [WORD_BOUNDARY.split(t) if t else [] for t in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(texts))
    coded = pa.array([w for words in split for w in words], pa.string()).dictionary_encode()
    aligned = align_words(coded.dictionary.to_pylist(), a, b)
    word = coded.indices.to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), n_words)
    sound = np.bincount(doc, ~aligned.sound[word], minlength=len(texts)) == 0
    word, doc, n_words = word[sound[doc]], doc[sound[doc]], np.where(sound, n_words, 0)

    def total(of_word: np.ndarray) -> np.ndarray:
        return np.bincount(doc, of_word[word], minlength=len(texts)).astype(np.int64)

    taken = aligned.groups.take(pa.array(word))
    ends = offsets(taken)[np.concatenate([[0], np.cumsum(n_words)])]
    groups = pa.Array.from_buffers(pa.string(), len(texts), [
        None, pa.py_buffer(ends.astype(np.int32)), taken.buffers()[2]])

    # Each document's distinct pairs, with their links added up over its words.
    code, times = np.unique(doc * len(aligned.sound) + word, return_counts=True)
    held_by, held = np.divmod(code, max(len(aligned.sound), 1))
    n_pairs = np.diff(aligned.first_pair)[held]
    at = np.repeat(aligned.first_pair[held], n_pairs) + spread(n_pairs)
    per_doc = pa.table({"doc": np.repeat(held_by, n_pairs), "pair": aligned.pair[at],
                        "links": np.repeat(times, n_pairs) * aligned.pair_links[at]})
    per_doc = per_doc.group_by(["doc", "pair"]).aggregate([("links", "sum")]).sort_by("doc")
    first = np.searchsorted(per_doc["doc"].to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
    links = per_doc["links_sum"].combine_chunks()
    return [pa.array(total(aligned.n_a)), pa.array(total(aligned.n_b)),
            pa.array(total(aligned.n_groups)),
            pa.array(np.bincount(per_doc["doc"].to_numpy(), links.to_numpy(),
                                 minlength=len(texts)).astype(np.int64)),
            pc.ascii_rtrim(groups, ";"),
            pa.ListArray.from_arrays(first, per_doc["pair"].combine_chunks()),
            pa.ListArray.from_arrays(first, links)]


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Groups and links of the two tokenizers' tokens in every text.

    Columns: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the numbers of tokens,
    groups and linked pairs of tokens; ``groups``, ids of A and B by group as in
    ``1,2|3;4|5,6``; and ``pairs`` with ``pair_links``, the distinct linked id pairs (A's id
    times 2**32, plus B's) and how often each is linked.

    Texts are taken with one blank before them. A null or empty text has no tokens, nor has
    one that either tokenizer doesn't give back byte by byte: its numbers are 0 and the other
    columns empty. Repeated rows, null ids and further columns are allowed; each row is
    aligned for itself.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
              "pairs array<long>, pair_links array<long>")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = vocabulary(tokenizer_a), vocabulary(tokenizer_b)
        for batch in batches:
            for rows in slices(batch, 1):
                columns = align_texts([t or "" for t in rows.column(1).to_pylist()], a, b)
                out = pa.RecordBatch.from_arrays([rows.column(0), *columns], names)
                for start in range(0, out.num_rows, ROWS_OUT):
                    yield out.slice(start, ROWS_OUT)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, count, best)``: how many texts link an id pair, and the most for its A id."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.max("count").over(of_a))


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Add how well the corpus supports each text's links, and drop the pairs.

    ``count_sum`` adds up, over the links, how many texts link the same id pair; ``n_best``
    counts the links whose pair is the one that most texts have for its A id, ties included.
    The counts are broadcast if they are small, as they are for usual vocabularies.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(pair_counts(rows), "token-pairs")
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("l")) \
        .select("row", F.col("l.pairs").alias("pair"), F.col("l.pair_links").alias("links"))
    support = (links.join(sized_broadcast(counts), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("count") == F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum")))
    return (rows.drop("pairs", "pair_links").join(support, "row", "left").drop("row")
            .fillna(0, ["n_best", "count_sum"]))
