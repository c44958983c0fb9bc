"""Language identification with a bit-sliced Bloom filter of n-grams.

The filter has a row of bits per slot, one bit per language. An n-gram's slots, combined with AND,
give the set of all languages that hold it in one look-up. The bits of a text's n-grams, counted per
language and corrected for the filter's false positives, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.batches import with_results
from starmart.session import stored

UNKNOWN = "und"
#: Lower-cases A-Z and turns every other ASCII character that is no letter into a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
BLANK = 0x20202020
#: Odd multipliers of the hash functions, one per slot of an n-gram.
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def ngrams(text: str) -> np.ndarray:
    """All runs of four bytes of a text's letters and word borders, as 32-bit numbers."""
    data = np.frombuffer(b" " + " ".join(text.split()).encode().translate(LETTERS) + b"   ", dtype=np.uint8).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return grams[grams != BLANK]


def has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


@dataclass
class LanguageFilter:
    """``slots`` is a matrix of bytes: a row per slot, eight languages to a byte."""

    languages: list[str]
    slots: np.ndarray
    shift: int

    def places(self, grams: np.ndarray) -> list[np.ndarray]:
        return [(grams * np.uint32(m)) >> np.uint32(self.shift) for m in MULTIPLIERS]

    def add(self, language: int, grams: np.ndarray) -> None:
        for place in self.places(grams):
            self.slots[place, language // 8] |= np.uint8(1 << language % 8)

    def counts(self, slots: list[np.ndarray], column: int) -> np.ndarray:
        held = self.slots[slots[0], column] & self.slots[slots[1], column] & self.slots[slots[2], column]
        return np.bincount(held, minlength=256) @ BITS

    def false_positives(self) -> np.ndarray:
        """Chance, per language, that an n-gram it lacks seems to be there."""
        set_bits = np.concatenate([np.bincount(c, minlength=256) @ BITS for c in self.slots.T])
        return (set_bits[:len(self.languages)] / len(self.slots)) ** len(MULTIPLIERS)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        wrong, names, scores = self.false_positives() if self.languages else np.zeros(0), [], []
        for text in texts:
            if not self.languages or not has_letter(text):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            grams = ngrams(text)
            slots = self.places(grams)
            hits = np.concatenate([self.counts(slots, c) for c in range(self.slots.shape[1])])[:len(self.languages)]
            share = np.clip((hits / max(1, len(grams)) - wrong) / np.maximum(1 - wrong, 1e-9), 0, 1)
            best = int(share.argmax())  # the language with the most training text wins ties
            names.append(self.languages[best])
            scores.append(float(share[best] / share.sum()) if share.sum() else 0.0)
        return names, scores


def learn_languages(documents: DataFrame, text: str, language: str, share: float = 2e-5) -> LanguageFilter:
    """Build the filter from the n-grams of all given texts; it has eight slots or more for each n-gram of the richest language.

    An n-gram belongs to a language if it makes up ``share`` of its text; what is rarer in a large corpus is mostly foreign names and noise.
    So the driver receives at most ``1 / share`` numbers per language. Rows without text or language teach nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for content, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_language.setdefault(name, []).append(content)
            for name, texts in by_language.items():
                for at in range(0, len(texts), 2000):
                    grams, counts = np.unique(np.concatenate([ngrams(t) for t in texts[at:at + 2000]]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                                                      pa.array(counts)], names=["language", "gram", "n"])

    counted = (documents.select(F.col(text), F.col(language).cast("string")).dropna()
               .mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")))
    counted = stored(counted, "ngrams")
    totals = counted.groupBy("language").agg(F.sum("n").alias("total"))
    top = counted.join(totals, "language").filter(F.col("n") >= share * F.col("total")).toPandas()
    sizes = top.groupby("language").n.sum().sort_values(ascending=False, kind="stable")
    slots = max(1 << 18, 1 << (8 * int(top.groupby("language").size().max() if len(top) else 0)).bit_length())
    found = LanguageFilter(list(sizes.index), np.zeros((slots, max(1, -(-len(sizes) // 8))), dtype=np.uint8), 33 - slots.bit_length())
    for i, name in enumerate(found.languages):
        found.add(i, top.gram[top.language == name].to_numpy().astype(np.uint32))
    return found


def identify(documents: DataFrame, text: str, languages: LanguageFilter, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, a learned language, and ``score``, its part of all languages' corrected counts (0 to 1).

    A text that is null or has no letter is ``und`` with score 0.
    """
    results = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return with_results(documents, [text], results, lambda texts: languages.predict(texts), keep)
