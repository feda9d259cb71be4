"""Quality scores from random-indexing word vectors and a small neural network.

Every word has a token: its form (case, marks, length, whether it repeats the word before) and a few bits
of its hash. A token's index vector is sparse and random; its context vector sums the index vectors of
the tokens around it over all documents. A document is the mean of both over its words, and a two-layer
network turns that into a probability, calibrated by a temperature on labelled documents it did not learn.

Null and empty texts get the share of good documents among the labelled ones. Without labels of both
kinds every document gets that share, or a half. Repeated rows get equal scores.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.llm import words as W
from heliotel.llm.labelled import SAMPLE, held_out, training_texts

DIMENSIONS, TOKENS, HIDDEN, EPOCHS = 32, 4096, 16, 60
GOOD = 0.3
_MARK = np.isin(np.arange(256), list(b"!#$%&*<>@[]^_`{|}~\\+=/"))
_UPPER, _LOWER = np.arange(256) - 65 < 26, np.arange(256) - 97 < 26
_UPPER[:65] = _LOWER[:97] = False
_draw = np.random.default_rng(3)
#: Two places and signs of each token's index vector.
_PLACE, _SIGN = _draw.integers(0, DIMENSIONS, (TOKENS, 2)), _draw.choice([-1.0, 1.0], (TOKENS, 2))
INDEX = np.zeros((TOKENS, DIMENSIONS))
np.add.at(INDEX, (np.arange(TOKENS)[:, None], _PLACE), _SIGN)


def tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token of each word, and where each text's begin."""
    data, at = W.text_bytes(text)
    found = W.split_words(data, at)
    if not len(found.key):
        return np.empty(0, np.int64), found.first

    def some(kind: np.ndarray, least: int) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int32)])
        return total[found.end] - total[found.start] >= least

    again = np.zeros(len(found.key), bool)
    again[1:] = found.key[1:] == found.key[:-1]
    form = some(_MARK, 1) + 2 * some(_UPPER, 2) + 4 * some(_LOWER, 1) + 8 * again + 16 * np.minimum((found.end - found.start) // 4, 3)
    return form * (TOKENS // 64) + (found.key % np.uint64(TOKENS // 64)).astype(np.int64), found.first


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Unit context vector of every token, from two words on either side, over all of ``docs``."""
    def summed(batches):
        total = np.zeros(TOKENS * DIMENSIONS)
        for batch in batches:
            for a, b in W.parts(batch.column(0)):
                token, first = tokens(batch.column(0)[a:b])
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for step in (1, 2):
                    near = owner[step:] == owner[:-step]
                    left, right = token[:-step][near], token[step:][near]
                    for mid, other in ((left, right), (right, left)):
                        for k in (0, 1):
                            total += np.bincount(mid * DIMENSIONS + _PLACE[other, k], _SIGN[other, k], len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["at", "value"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(summed, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(TOKENS * DIMENSIONS)
    out[rows["at"].to_numpy(np.int64)] = rows["value"].round()
    out = out.reshape(TOKENS, DIMENSIONS)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pooled(text: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each text's words."""
    out = np.zeros((len(text), vectors.shape[1]))
    for a, b in W.parts(text):
        token, first = tokens(text[a:b])
        n = np.diff(first)
        if len(token):
            out[a:b][n > 0] = np.add.reduceat(vectors[token], first[:-1][n > 0]) / n[n > 0, None]
    return out


class Network(NamedTuple):
    """Two layers over standardised inputs; ``base`` is the score of a text without words."""

    base: float
    middle: np.ndarray = np.zeros(1)
    spread: np.ndarray = np.ones(1)
    layers: tuple = ()
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.middle) / self.spread @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.full(len(x), self.base)
        return np.where(x.any(1), 1 / (1 + np.exp(-self.logits(x) / self.temperature)), self.base)


def train(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit by Adam on four fifths of the rows, then choose the temperature with the least log loss on the rest."""
    base = float(y.mean()) if len(y) else 0.5
    if not 0 < y.sum() < len(y):
        return Network(base)
    draw = np.random.default_rng(5)
    order = draw.permutation(len(y))
    learn, check = order[len(y) // 5:], order[:len(y) // 5]
    net = Network(base, x[learn].mean(0), x[learn].std(0) + 1e-3,
                  (draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)))
    moment, power, step = [np.zeros_like(w) for w in net.layers], [np.zeros_like(w) for w in net.layers], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(draw.permutation(learn), max(1, len(learn) // 64)):
            inputs = (x[rows] - net.middle) / net.spread
            hidden = np.tanh(inputs @ net.layers[0] + net.layers[1])
            wrong = (1 / (1 + np.exp(-(hidden @ net.layers[2] + net.layers[3]))) - y[rows]) / len(rows)
            back = wrong[:, None] * net.layers[2] * (1 - hidden ** 2)
            step += 1
            for k, slope in enumerate((inputs.T @ back + 1e-4 * net.layers[0], back.sum(0), hidden.T @ wrong, wrong.sum(keepdims=True))):
                moment[k] += 0.1 * (slope - moment[k])
                power[k] += 0.001 * (slope ** 2 - power[k])
                net.layers[k][...] -= 0.005 * moment[k] / (1 - 0.9 ** step) / (np.sqrt(power[k] / (1 - 0.999 ** step)) + 1e-8)
    logits = net.logits(x[check])
    loss = lambda t: np.logaddexp(0, np.where(y[check] == 1, -1, 1) * logits / t).mean()
    return net._replace(temperature=min(np.geomspace(0.25, 8, 41), key=loss) if len(check) else 1.0)


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, held_out, score (chance of good quality) and predicted for each document."""
    vectors = np.hstack([INDEX, context_vectors(docs)])

    @F.arrow_udf("array<double>")
    def pool(text: pa.Array) -> pa.Array:
        held = pooled(text, vectors)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(held) + 1, dtype=np.int32) * held.shape[1]), pa.array(held.ravel()))

    rows = training_texts(docs, labels, "quality", sample).select("doc_id", pool(F.col("text").cast("string")).alias("x"), "label").toPandas().sort_values("doc_id")
    net = train(np.array(rows["x"].tolist(), float).reshape(len(rows), vectors.shape[1]), rows["label"].to_numpy(float))

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(net.score(pooled(text, vectors)))

    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text").cast("string")).alias("score"))
            .withColumn("predicted", F.expr(f"if(score >= {GOOD}, 1, 0)")))
