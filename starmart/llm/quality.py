"""Quality classifier: random-indexing word vectors pooled per document, then a small network.

Every word owns a random index vector. Its word vector is that index vector plus the mean of its
neighbours' index vectors over the training texts, so words used alike lie close together. A
document is the mean of its word vectors; a two-layer network turns it into a probability, whose
temperature is fitted on texts the network has not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.batches import with_results

WORD = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|\n+")
#: Stand-ins for words outside the vocabulary, and for each repetition within a text.
SHAPES = ["<lower>", "<upper>", "<title>", "<mixed>", "<number>", "<mark>", "<break>", "<repeat>"]


def shape(word: str) -> int:
    if word.isalpha():
        return 0 if word.islower() else 1 if word.isupper() and len(word) > 1 else 2 if word.istitle() else 3
    return 4 if word.isdigit() else 6 if word.isspace() else 5


class Vocabulary(dict):
    """Word numbers; a word that is not listed has the number of its shape."""

    def __missing__(self, word: str) -> int:
        return shape(word)


def split_words(text: str | None) -> tuple[list[str], int]:
    """All words of a text, and how many repeat one of the two words before them or, as lines, an earlier line."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if len(line) > 20]
    return words, len(lines) - len(set(lines)) + sum(map(eq, words, words[1:])) + sum(map(eq, words, words[2:]))


def with_repeats(numbers: np.ndarray, repeats: int) -> np.ndarray:
    return np.append(numbers, np.full(repeats, SHAPES.index("<repeat>"))).astype(np.int64)


@dataclass
class QualityModel:
    vocabulary: Vocabulary
    vectors: np.ndarray
    scale: tuple[np.ndarray, np.ndarray]
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def numbers(self, text: str | None) -> np.ndarray:
        words, repeats = split_words(text)
        return with_repeats(np.array([self.vocabulary[word] for word in words]), repeats)

    def pooled(self, numbers: np.ndarray) -> np.ndarray:
        counts = np.bincount(numbers, minlength=1)
        used = counts.nonzero()[0]
        return counts[used] @ self.vectors[used] / max(1, len(numbers))

    def probabilities(self, texts: Iterable[str | None]) -> np.ndarray:
        pooled = [self.pooled(self.numbers(text)) for text in texts]
        if not pooled:
            return np.zeros(0)
        return sigmoid(logits((np.array(pooled) - self.scale[0]) / self.scale[1], self.layers) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logits(x: np.ndarray, layers: tuple) -> np.ndarray:
    inner, inner_bias, outer, outer_bias = layers
    return np.maximum(x @ inner + inner_bias, 0) @ outer + outer_bias


def word_vectors(texts: list[np.ndarray], size: int, dimensions: int, window: int, seed: int) -> np.ndarray:
    """Random indexing: each word's own index vector plus the mean index vector of its neighbours."""
    rng = np.random.default_rng(seed)
    index = rng.choice([-1.0, 0.0, 1.0], p=[0.05, 0.9, 0.05], size=(size, dimensions))
    around, seen = np.zeros((size, dimensions)), np.zeros(size)
    for start in range(0, len(texts), 500):
        joined = np.concatenate([np.append(t, [-1] * window) for t in texts[start:start + 500]])
        for step in range(1, window + 1):
            left, right = joined[:-step], joined[step:]
            inside = (left >= 0) & (right >= 0)
            pairs, counts = np.unique(left[inside] * size + right[inside], return_counts=True)
            for word, other in ((pairs // size, pairs % size), (pairs % size, pairs // size)):
                np.add.at(around, word, counts[:, None] * index[other])
                np.add.at(seen, word, counts)
    return index + around / np.maximum(seen, 1)[:, None]


def train_network(x: np.ndarray, y: np.ndarray, hidden: int, epochs: int, decay: float, seed: int) -> tuple:
    """Two layers fitted with Adam on the log loss."""
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
               rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 128):
            xb, yb = x[order[at:at + 128]], y[order[at:at + 128]]
            active = np.maximum(xb @ weights[0] + weights[1], 0)
            error = (sigmoid(active @ weights[2] + weights[3]) - yb) / len(xb)
            back = np.outer(error, weights[2]) * (active > 0)
            gradients = [xb.T @ back + decay * weights[0], back.sum(0), active.T @ error + decay * weights[2],
                         np.array([error.sum()])]
            step += 1
            for i, g in enumerate(gradients):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                weights[i] -= 0.003 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return weights[0], weights[1], weights[2], float(weights[3][0])


def best_temperature(raw: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the least log loss on texts kept out of training."""
    def loss(t: float) -> float:
        p = np.clip(sigmoid(raw / t), 1e-6, 1 - 1e-6)
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())

    return min(np.geomspace(0.5, 8, 41), key=loss) if len(y) else 1.0


def fit_quality(labelled: DataFrame, text: str, label: str, order: str, dimensions: int = 128, window: int = 2,
                hidden: int = 32, min_share: float = 0.004, epochs: int = 40, seed: int = 7) -> QualityModel:
    """Learn from a bounded sample of labelled texts (see :func:`training_sample`).

    Texts reach the driver one by one and are kept as word numbers only. ``order`` is a column that
    fixes the order of training. Words in under ``min_share`` of the texts count by their shape.
    With fewer than two texts or one label only, every score is the share of label 1.
    """
    numbering: dict[str, int] = {}
    texts, labels, order_of, in_texts = [], [], [], Counter()
    for row in labelled.select(order, text, label).toLocalIterator():
        words, repeats = split_words(row[1])
        in_texts.update(set(words))
        texts.append((np.array([numbering.setdefault(w, len(numbering)) for w in words], dtype=np.int64), repeats))
        labels.append(float(row[2]))
        order_of.append(row[0])
    least = max(2, min_share * len(texts))
    listed = sorted(w for w, n in in_texts.items() if n >= least)
    vocabulary = Vocabulary({w: i + len(SHAPES) for i, w in enumerate(listed)})
    size = len(vocabulary) + len(SHAPES)
    renumber = np.array([vocabulary[w] for w in numbering], dtype=np.int64)
    by_order = sorted(range(len(texts)), key=lambda i: order_of[i])
    numbers = [with_repeats(renumber[texts[i][0]], texts[i][1]) for i in by_order]
    y = np.array([labels[i] for i in by_order])
    vectors = word_vectors(numbers, size, dimensions, window, seed) if numbers else np.zeros((size, dimensions))
    model = QualityModel(vocabulary, vectors, (np.zeros(dimensions), np.ones(dimensions)), (), 1.0)
    if len(set(labels)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
        model.layers = (np.zeros((dimensions, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
        return model
    x = np.array([model.pooled(n) for n in numbers])
    model.scale = (x.mean(0), x.std(0) + 0.05 * x.std() + 1e-9)
    x = (x - model.scale[0]) / model.scale[1]
    kept_out = np.arange(len(x)) % 5 == 4
    model.layers = train_network(x[~kept_out], y[~kept_out], hidden, epochs, 1e-3, seed)
    model.temperature = best_temperature(logits(x[kept_out], model.layers), y[kept_out])
    return model


def training_sample(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                    rows: int = 6000) -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of the key; rows without key or label are left out.

    Only the chosen keys and labels are broadcast, never more than ``rows`` of them.
    """
    chosen = (labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(key).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(rows))
    return (documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
            .join(F.broadcast(chosen), F.col("_key") == F.col(key)).select("_key", "_text", "_label"))


def score_quality(documents: DataFrame, text: str, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``: the probability of label 1 for each whole text; null counts as empty."""
    return with_results(documents, [text], T.StructType([T.StructField("score", T.DoubleType())]),
                        lambda texts: [model.probabilities(texts)], keep)
