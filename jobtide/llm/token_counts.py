"""Token counts of whole texts, for budgets and length limits.

Only lengths leave the tasks. Texts are encoded in batches of about equal size rather
than equal row counts, and a long text is cut at safe boundaries first: a single blank
between two letters or digits, which no token crosses. The counts of the parts add up to
the count of the whole text, so one very long text is as cheap to encode as many short
ones and needs no more memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_CHARS = 1 << 20
PART_CHARS = 1 << 16
BOUNDARY = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


@lru_cache(maxsize=2)
def counter(path: str) -> tuple[Callable[[list[str]], list[int]], int]:
    """A function from texts to token counts, and how much of the blank at a cut to skip.

    A ``.model`` file puts a blank before every text itself, so the blank at a cut goes;
    a ``.json`` tokenizer adds nothing, so the blank stays with the later part.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], 1
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(
        texts, add_special_tokens=False)], 0


def parts(text: str, skip: int, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut at safe boundaries only."""
    start = 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start() + skip
    yield text[start:]


def batched(texts: Iterator[str], skip: int) -> Iterator[tuple[list[int], list[str]]]:
    """(row numbers, parts) of about ``BATCH_CHARS`` characters each."""
    rows, batch, chars = [], [], 0
    for row, text in enumerate(texts):
        for part in parts(text, skip):
            rows.append(row)
            batch.append(part)
            chars += len(part)
            if chars >= BATCH_CHARS:
                yield rows, batch
                rows, batch, chars = [], [], 0
    if rows:
        yield rows, batch


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs``, repeated rows included.

    ``tokenizer`` is a ``.json`` or ``.model`` file that every executor can read. Nothing
    is added, cut off or padded. A null text counts as an empty one. Null ids stay null,
    and other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, skip = counter(tokenizer)
        for batch in batches:
            total = np.zeros(batch.num_rows, np.int64)
            texts = (t.as_py() or "" for t in batch.column(2))
            for rows, texts_now in batched(texts, skip):
                np.add.at(total, rows, count(texts_now))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(total)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.col(text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        text.alias("text"))
            .mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long"))
