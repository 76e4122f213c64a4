"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its text blocks, each with the path of tags (and their
class and id words) that it lies in. A bidirectional LSTM reads hashed vectors of the path
and of the words, block after block from both ends, and so labels every block knowing the
whole page: a paragraph after a list of replies is judged differently from one after a
headline. The text of all blocks labelled as article, in page order, is the main text.

The network is small and runs in numpy, for many pages at once. It is trained where it is
first used, on the layouts of :mod:`jobtide.llm.page_layouts`, and always comes out alike.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.page_layouts import ARTICLE, layout

PATH_SIZE, WORD_SIZE, SHAPE_SIZE = 192, 32, 4
INPUT = PATH_SIZE + WORD_SIZE + SHAPE_SIZE
HIDDEN = 16
TRAINING_PAGES = 1200
ROUNDS = 6
PAGE_BATCH = 256
READ_BLOCKS = 4096

UNSEEN = ("script|style|title|textarea|template|noscript|iframe|svg|select|canvas|object"
          "|annotation|annotation-xml")
TAG = re.compile(
    # Only elements of drawings and formulas may close themselves; a script runs to its end tag.
    rf"<!--.*?(?:-->|\Z)|<(?:svg|annotation)\b[^>]*/>|<({UNSEEN})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^'">]++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+>""",
    re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr "
             "math mfrac mi mn mo mover mrow ms msqrt mstyle msub msubsup msup mtext munder munderover "
             "semantics".split())
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def slot(name: str, size: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % size


class WordSlots(dict):
    """Input column of each word, worked out once while the memory is in bounds."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = PATH_SIZE + slot(word, WORD_SIZE)
        return found


WORD_SLOTS = WordSlots()


@lru_cache(maxsize=20_000)
def path_slots(tag: str, attributes: str) -> tuple[int, ...]:
    words = re.findall("[a-z]+", " ".join(NAMES.findall(attributes)).lower()) if attributes else []
    return tuple({slot(tag, PATH_SIZE), *(slot("." + w, PATH_SIZE) for w in words)})


def blocks(page: str) -> list[tuple[str, list[tuple[int, ...]], int]]:
    """(text, slots of each element around it, characters within links) of each block."""
    out, open_tags, piece, linked, path = [], [], [], 0, []
    at, blank = 0, True

    def flush() -> None:
        nonlocal piece, linked, blank
        if not blank:
            text = " ".join("".join(piece).split())
            out.append((text, path, min(linked, len(text))))
        piece, linked, blank = [], 0, True

    def add(text: str) -> None:
        nonlocal linked, path, blank
        if blank:
            path = [s for _, s in open_tags]
        if "&" in text:
            text = html.unescape(text)
        blank = blank and text.isspace()
        piece.append(text)
        for name, _ in open_tags:
            if name == "a":
                linked += len(text.strip())
                break

    for found in TAG.finditer(page):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        if not found[3]:
            continue
        name = found[3].lower()
        if name not in INLINE or name == "ins":
            flush()
        if found[2]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == name:
                    del open_tags[depth:]
                    break
            continue
        if name in VOID:
            continue
        closes = CLOSES.get(name) or (() if name in INLINE else {"p"})
        for depth in range(len(open_tags) - 1, -1, -1):
            if open_tags[depth][0] in closes:
                del open_tags[depth:]
                break
            if open_tags[depth][0] not in INLINE:
                break
        open_tags.append((name, path_slots(name, found[4])))
    if at < len(page):
        add(page[at:])
    flush()
    return out


def vectors(found: list[tuple[str, list[tuple[int, ...]], int]]) -> np.ndarray:
    """One input row for each block."""
    columns, sizes, weights = [], [], []
    shape = np.empty((len(found), SHAPE_SIZE), np.float32)
    for row, (text, path, linked) in enumerate(found):
        near = set().union(*path)
        words = text.lower().split()
        columns.extend(near)
        columns.extend(map(WORD_SLOTS.__getitem__, words))
        sizes += (len(near), len(words))
        weights += (1.0, 4.0 / (3 + len(words)))
        shape[row] = (np.log1p(len(words)) / 4, linked / len(text), text[-1] in ".!?", len(path) / 8)
    at = np.repeat(np.arange(2 * len(found)) // 2 * INPUT, sizes) + np.array(columns, np.int64)
    out = np.bincount(at, np.repeat(weights, sizes), len(found) * INPUT)
    out = np.minimum(out, 1).reshape(-1, INPUT).astype(np.float32)
    out[:, PATH_SIZE + WORD_SIZE:] = shape
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output for every block of a page."""

    def __init__(self, seed: int = 1) -> None:
        rnd = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (rnd.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        # Index 0 reads forwards, 1 backwards; gates: input, forget, output, candidate.
        self.weights = [start(2, INPUT, 4 * HIDDEN), start(2, HIDDEN, 4 * HIDDEN),
                        np.zeros((2, 1, 4 * HIDDEN), np.float32), start(2 * HIDDEN, 1)[:, 0],
                        np.zeros(1, np.float32)]

    def forward(self, pages: np.ndarray, sizes: np.ndarray) -> tuple:
        """Scores of ``pages`` (page, block, input), of which ``sizes`` blocks count."""
        read, again, bias, out, shift = self.weights
        count, longest, _ = pages.shape
        steps = np.arange(longest)
        # Backwards within each page's own length; the padding stays behind it.
        turn = np.where(steps < sizes[:, None], sizes[:, None] - 1 - steps, steps)
        rows = np.arange(count)[:, None]
        inputs = np.stack([pages, pages[rows, turn]])
        given = (inputs.reshape(2, -1, INPUT) @ read + bias).reshape(2, count, longest, -1)
        given = given.transpose(0, 2, 1, 3)
        hidden = np.zeros((2, longest + 1, count, HIDDEN), np.float32)
        cell = np.zeros_like(hidden)
        gates = np.empty((2, longest, count, 4 * HIDDEN), np.float32)
        for t in range(longest):
            g = given[:, t] + hidden[:, t] @ again
            g[..., :3 * HIDDEN] = sigmoid(g[..., :3 * HIDDEN])
            g[..., 3 * HIDDEN:] = np.tanh(g[..., 3 * HIDDEN:])
            gates[:, t] = g
            i, f, o, c = np.split(g, 4, -1)
            cell[:, t + 1] = f * cell[:, t] + i * c
            hidden[:, t + 1] = o * np.tanh(cell[:, t + 1])
        ahead = hidden[0, 1:].transpose(1, 0, 2)
        back = hidden[1, 1:].transpose(1, 0, 2)[rows, turn]
        both = np.concatenate([ahead, back], -1)
        return sigmoid(both @ out + shift), (inputs, turn, rows, hidden, cell, gates, both)

    def gradients(self, state: tuple, error: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights for ``error`` (page, block) at the output."""
        _, again, _, out, _ = self.weights
        inputs, turn, rows, hidden, cell, gates, both = state
        into = error[..., None] * out
        back = np.zeros_like(into[..., HIDDEN:])
        back[rows, turn] = into[..., HIDDEN:]
        came = np.stack([into[..., :HIDDEN], back]).transpose(0, 2, 1, 3)
        dh, dc = np.zeros_like(hidden[:, 0]), np.zeros_like(cell[:, 0])
        dg = np.empty_like(gates)
        for t in range(gates.shape[1] - 1, -1, -1):
            i, f, o, c = np.split(gates[:, t], 4, -1)
            dh = dh + came[:, t]
            top = np.tanh(cell[:, t + 1])
            dc = dc + dh * o * (1 - top ** 2)
            dg[:, t] = np.concatenate([dc * c * i * (1 - i), dc * cell[:, t] * f * (1 - f),
                                       dh * top * o * (1 - o), dc * i * (1 - c ** 2)], -1)
            dh, dc = dg[:, t] @ again.transpose(0, 2, 1), dc * f
        by_step = dg.reshape(2, -1, 4 * HIDDEN)
        by_page = dg.transpose(0, 2, 1, 3).reshape(by_step.shape)
        before = hidden[:, :-1].reshape(2, -1, HIDDEN)
        return [inputs.reshape(2, -1, INPUT).transpose(0, 2, 1) @ by_page,
                before.transpose(0, 2, 1) @ by_step,
                dg.sum((1, 2))[:, None], np.einsum("pt,pth->h", error, both), error.sum()[None]]

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = ROUNDS,
              batch: int = 32, rate: float = 0.01) -> None:
        """Gradient descent with momentum and scaled steps (Adam) on whole pages."""
        rnd = np.random.default_rng(0)
        mean = [np.zeros_like(w) for w in self.weights]
        square = [np.zeros_like(w) for w in self.weights]
        step = 0
        for turn in range(rounds):
            order = rnd.permutation(len(pages))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                block, sizes = padded([pages[i] for i in chosen])
                block = block * (rnd.random(block.shape) > 0.1)  # no single mark is relied on,
                block[rnd.random(len(block)) < 0.3, :, PATH_SIZE:PATH_SIZE + WORD_SIZE] = 0  # or word
                want, _ = padded([labels[i][:, None] for i in chosen])
                found, state = self.forward(block.astype(np.float32), sizes)
                error = (found - want[..., 0]) * (np.arange(block.shape[1]) < sizes[:, None])
                step += 1
                pace = rate * (1 - turn / rounds)
                for w, g, m, s in zip(self.weights, self.gradients(state, error / len(chosen)),
                                      mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-7)

    def read(self, rows: np.ndarray) -> np.ndarray:
        """What input rows add to the gates of both directions, ``(direction, row, gate)``."""
        return rows @ self.weights[0] + self.weights[2]

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Output of every block, from what :meth:`read` gives; keeps one step's state only."""
        _, again, _, out, shift = self.weights
        sizes = [p.shape[1] for p in pages]
        given = np.zeros((2, max(sizes), len(pages), 4 * HIDDEN), np.float32)
        for i, page in enumerate(pages):
            given[0, :sizes[i], i], given[1, :sizes[i], i] = page[0], page[1, ::-1]
        hidden = cell = np.zeros((2, len(pages), HIDDEN), np.float32)
        found = np.empty(given.shape[:3], np.float32)
        for t in range(given.shape[1]):
            g = given[:, t] + hidden @ again
            i, f, o = np.split(sigmoid(g[..., :3 * HIDDEN]), 3, -1)
            cell = f * cell + i * np.tanh(g[..., 3 * HIDDEN:])
            hidden = o * np.tanh(cell)
            found[:, t] = (hidden @ out.reshape(2, HIDDEN, 1))[..., 0]
        return [sigmoid(found[0, :n, i] + found[1, :n, i][::-1] + shift) for i, n in enumerate(sizes)]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, given as :meth:`read` returns it, which blocks belong to the article."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p.shape[1]),
                       key=lambda i: pages[i].shape[1])
        at = 0
        while at < len(order):
            stop = at + 1  # pages of like length, and no more than some 20,000 blocks
            while stop < len(order) and pages[order[stop]].shape[1] * (stop + 1 - at) < 20_000:
                stop += 1
            for i, found in zip(order[at:stop], self.scores([pages[i] for i in order[at:stop]])):
                out[i] = found > 0.5
            at = stop
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in pages])
    out = np.zeros((len(pages), sizes.max(), pages[0].shape[1]), np.float32)
    for row, page in zip(out, pages):
        row[:len(page)] = page
    return out, sizes


def labelled_page(rnd: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """Input rows and labels of an invented page, each block marked while it is parsed."""
    pieces = layout(rnd)
    page, labels = "", []
    for piece, label in pieces:
        page += piece
        if label >= 0:
            labels.append(label)
    found = blocks(page)
    if len(found) != len(labels):
        raise ValueError("each labelled piece of a layout must be one block")
    return vectors(found) if found else np.zeros((0, INPUT), np.float32), np.array(labels, np.float32)


@lru_cache(maxsize=1)
def trained() -> BlockLabeller:
    rnd = random.Random(11)
    made = [m for m in (labelled_page(rnd) for _ in range(TRAINING_PAGES)) if len(m[1])]
    model = BlockLabeller()
    model.train([m[0] for m in made], [m[1] for m in made])
    return model


def main_texts(pages: list[str], model: BlockLabeller) -> list[str]:
    found = [blocks(p) for p in pages]
    # Input rows are wide, so a long page's are made and read some thousand at a time.
    labels = model.label([np.concatenate(
        [np.zeros((2, 0, 4 * HIDDEN), np.float32),
         *(model.read(vectors(f[at:at + READ_BLOCKS])) for at in range(0, len(f), READ_BLOCKS))], 1)
        for f in found])
    return [" ".join(text for (text, _, _), keep in zip(f, k) if keep)
            for f, k in zip(found, labels)]


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text",
                      model: BlockLabeller | None = None) -> DataFrame:
    """``pages`` with the main text in place of the HTML, empty where there is none.

    The other columns stay, but for one that is called like ``text_col``. A null page has
    an empty text. Character references are decoded, white space within a block is one
    blank, and blocks are joined by one.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or trained())
    others = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGE_BATCH):
                part = batch.slice(at, PAGE_BATCH)
                texts = main_texts([p or "" for p in part.column(0).to_pylist()], shared.value)
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *part.columns[1:]],
                                                 [text_col, *others])

    chosen = pages.select(F.col(html_col).alias("_html"), *others)
    schema = chosen.withColumnRenamed("_html", text_col).withColumn(
        text_col, F.col(text_col).cast("string")).schema
    return chosen.mapInArrow(run, schema)
