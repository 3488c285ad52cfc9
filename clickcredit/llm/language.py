"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Bytes of a window; texts are cut into as many as they need.
WINDOW = 256

#: Bytes that a filter spans, and filters of each width.
WIDTHS = (2, 3, 4)
FILTERS = 8

#: Labelled documents to learn from, for each language and in all.
PER_LANGUAGE = 1500
SAMPLE = 60_000

UNKNOWN = "und"


@dataclass
class ByteNet:
    """Filters by width (offset, byte, filter), their biases, and the output layer."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def tables(self) -> list[list[np.ndarray]]:
        """For each width, the summed weights of every pair of neighbouring bytes."""
        return [[(w[j][:, None] + w[j + 1][None]).reshape(65536, -1) for j in range(0, len(w) - 1, 2)]
                for w in self.filters]

    def features(self, codes: np.ndarray, tables: list[list[np.ndarray]],
                 where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter in each window; codes: (WINDOW, windows).

        Two neighbouring bytes are looked up at once in ``tables``.  With ``where``, also the
        positions of the largest responses.
        """
        pairs = codes[:-1].astype(np.uint16) << 8 | codes[1:]
        best, at = [], []
        for weights, summed in zip(self.filters, tables):
            width, n = len(weights), len(codes) - len(weights) + 1
            total = summed[0].take(pairs[:n], axis=0)
            for j, table in enumerate(summed[1:], 1):
                total += table.take(pairs[2 * j:2 * j + n], axis=0)
            if width % 2:
                total += weights[-1].take(codes[width - 1:width - 1 + n], axis=0)
            best.append(total.max(axis=0))
            if where:
                at.append(total.argmax(axis=0))
        return np.concatenate(best, axis=1), at

    def probabilities(self, codes: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        hidden = np.maximum(self.features(codes, tables)[0] + self.bias, 0)
        return softmax(hidden @ self.out + self.out_bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The whole text as lower-case bytes in windows (windows, WINDOW), and how many bytes each holds."""
    data = text.lower().encode()
    count = -(-len(data) // WINDOW)
    held = np.full(count, WINDOW, np.float32)
    held[-1] = len(data) - WINDOW * (count - 1)
    return np.frombuffer(data.ljust(count * WINDOW), np.uint8).reshape(count, WINDOW), held


def train(texts: list[str], languages: list[str], epochs: int = 12, seed: int = 7) -> ByteNet:
    """Fit the network on labelled pieces of text, with max pooling and a softmax over languages.

    Only the bytes under a filter's largest response get a gradient.  Some pieces are cut
    short, so that short texts are known too.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    target = np.searchsorted(names, languages)
    codes = np.stack([windows(t or " ")[0][0] for t in texts])
    for row in np.flatnonzero(rng.random(len(codes)) < 0.3):
        codes[row, rng.integers(12, WINDOW):] = 32
    total = FILTERS * len(WIDTHS)
    net = ByteNet(names, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(total, np.float32), rng.normal(0, 0.3, (total, len(names))).astype(np.float32),
                  np.zeros(len(names), np.float32))
    weights = [*net.filters, net.bias, net.out, net.out_bias]
    mean, spread = ([np.zeros_like(w) for w in weights] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(codes))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            x = np.ascontiguousarray(codes[batch].T)
            pooled, at = net.features(x, net.tables(), where=True)
            hidden = np.maximum(pooled + net.bias, 0)
            error = softmax(hidden @ net.out + net.out_bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            back = (error @ net.out.T) * (hidden > 0)
            grads = []
            columns, filters = np.arange(len(batch))[:, None], np.arange(FILTERS)[None]
            for i, width in enumerate(WIDTHS):
                grad = np.zeros_like(net.filters[i])
                for j in range(width):
                    np.add.at(grad[j], (x[at[i] + j, columns], filters), back[:, i * FILTERS:(i + 1) * FILTERS])
                grads.append(grad)
            grads += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, v in zip(weights, grads, mean, spread):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def labelled_pieces(docs: DataFrame) -> list[tuple[str, str]]:
    """About ``PER_LANGUAGE`` pieces of text for each language of ``docs(doc_id, text, lang)``, or fewer where many languages share ``SAMPLE``.

    Documents are chosen by a hash of their id, and a piece starts at a place that the hash
    decides, so the same table gives the same pieces.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return []
    wanted = min(PER_LANGUAGE, SAMPLE / len(counts))
    chance = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], wanted / r["count"])])
    spot = F.xxhash64("doc_id", F.lit("piece"))
    start = F.pmod(spot, F.greatest(F.lit(1), F.char_length("text") - WINDOW)) + 1
    rows = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < chance[F.col("lang")] * 1_000_000)
            .where(F.col("text").rlike(r"\p{L}"))
            .select("lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("piece"))
            .limit(2 * SAMPLE).collect())
    return sorted((r["lang"], r["piece"]) for r in rows)


def _means(texts: Iterator[str], net: ByteNet, tables: list[list[np.ndarray]]) -> Iterator[np.ndarray]:
    """Each text's mean probabilities; short texts share a pass, long ones take several."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> Iterator[np.ndarray]:
        codes = np.concatenate([rows for rows, _ in waiting])
        held = np.concatenate([h for _, h in waiting])
        weighted = np.concatenate([net.probabilities(np.ascontiguousarray(codes[at:at + 256].T), tables)
                                   for at in range(0, len(codes), 256)]) * held[:, None]
        starts = np.cumsum([0, *(len(rows) for rows, _ in waiting[:-1])])
        yield from np.add.reduceat(weighted, starts) / np.add.reduceat(held, starts)[:, None]

    for text in texts:
        waiting.append(windows(text))
        if sum(len(rows) for rows, _ in waiting) >= 256:
            yield from flush()
            waiting.clear()
    if waiting:
        yield from flush()


def identify(docs: DataFrame, net: ByteNet | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text)``.

    The network sees the whole text in windows; their probabilities are averaged by the bytes
    they hold, and the language with the largest mean is predicted, its mean being the score.
    Texts that are null or have no letter, and all texts if there is no network, get ``und``
    with score 0.  Extra columns are ignored.
    """
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = net.tables() if net else []
        for batch in batches:
            names, scores = [UNKNOWN] * len(batch), [0.0] * len(batch)
            known = [i for i, lettered in enumerate(batch.column(2).to_pylist()) if lettered and net]
            for i, means in zip(known, _means((batch.column(1)[i].as_py() for i in known), net, tables)):
                best = int(means.argmax())
                names[i], scores[i] = net.languages[best], min(1.0, float(means[best]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select(F.col("doc_id").cast("long"), "text", lettered.alias("lettered"))
            .mapInArrow(predicted, "doc_id long, lang_pred string, score double"))
