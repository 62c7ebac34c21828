"""Toxic text by compression distance.

Two zstandard dictionaries are trained apart from each other: one on ordinary text and
one on words that tell toxic documents from ordinary ones. Every window of a text, a
word long, is compressed with either. Where the toxic dictionary saves enough bytes,
the window is toxic; how many there are at several thresholds decides on the text.

Compressed lengths are whole bytes, too coarse for a short word. So each character is
written as four bytes that stand for it and the few before it: a stretch that a
dictionary knows still costs one reference, and every other character costs its bytes.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents of each label that are read for fitting at most, and the longest of them in characters.
SAMPLE, SAMPLE_CHARS = 2_000, 50_000
#: Bytes of the dictionaries, and compression level.
ORDINARY_BYTES, TOXIC_BYTES, LEVEL = 16_384, 12_288, 19
#: Characters before each one that its code also stands for.
CONTEXT = 4
#: Saved bytes at which windows are counted.
THRESHOLDS = np.array([1, 4, 7, 10, 13, 16])
#: Distinct windows whose savings a task remembers.
REMEMBERED = 300_000
#: Length of the pieces of words that are counted, and the log-likelihood ratio at which one is surely commoner in toxic documents.
PIECE, SURE = 5, 40.0
_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")


def words_of(text: str | None) -> list[str]:
    return text.lower().split() if text else []


def window_of(word: str) -> bytes:
    """A word's letters between two spaces, four bytes to a character; without letters it is empty."""
    letters = _EDGES.sub("", word)
    padded = f" {letters} "
    return b"".join(crc32(padded[max(0, at - CONTEXT):at + 1].encode("utf-8", "replace")).to_bytes(4, "little")
                    for at in range(1, len(padded))) if letters else b""


def pieces(word: str) -> set[str]:
    padded = f" {_EDGES.sub('', word)} "
    return {padded[at:at + PIECE] for at in range(len(padded) - PIECE + 1)}


def telling_words(toxic: list[list[str]], ordinary: list[list[str]]) -> list[str]:
    """All words of toxic documents with a piece that surely more of them hold, repeats included."""
    held = [Counter(piece for words in documents for piece in set().union(*map(pieces, set(words)))) for documents in (toxic, ordinary)]
    telling = set()
    for piece, count in held[0].items():
        other = held[1][piece]
        even = (count + other) / (len(toxic) + len(ordinary))  # share of documents if labels made no difference
        ratio = count * math.log(count / (even * len(toxic))) + (other * math.log(other / (even * len(ordinary))) if other else 0)
        if count > even * len(toxic) and 2 * ratio > SURE:
            telling.add(piece)
    return [word for words in toxic for word in words if pieces(word) & telling]


def trained_dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary; too few samples to train on are themselves the dictionary."""
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=8, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[:size]


class Savings:
    """Bytes of a window's compressed length that the toxic dictionary saves against the ordinary one."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.remembered: dict[str, int] = {}
        self.compressors = []
        for content in (ordinary, toxic):
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))

    def of(self, word: str) -> int:
        saved = self.remembered.get(word)
        if saved is None:
            window = window_of(word)
            ordinary, toxic = (len(each.compress(window)) for each in self.compressors)
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            saved = self.remembered[word] = ordinary - toxic if window else 0
        return saved

    def counts(self, words: list[str]) -> np.ndarray:
        """Logarithms of the number of windows, and of those above each threshold."""
        saved = np.fromiter(map(self.of, words), float, len(words))
        return np.log1p([len(words), *(saved[:, None] >= THRESHOLDS).sum(axis=0)])


@dataclass
class ToxicScore:
    """Dictionaries and the weights that turn a text's counts into a probability."""

    ordinary: bytes
    toxic: bytes
    mean: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null counts as empty."""
        model = self

        @F.arrow_udf("double")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            savings = Savings(model.ordinary, model.toxic)
            for texts in batches:
                rows = [savings.counts(words_of(text.as_py())) for text in texts]
                yield pa.array(probability(np.reshape(rows, (-1, len(model.mean))), model.mean, model.weights), pa.float64())

        return scored(text)


def probability(rows: np.ndarray, mean: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip((rows - mean) @ weights[1:] + weights[0], -30, 30)))


def calibrate(rows: np.ndarray, labels: np.ndarray, importance: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression by Newton's method, with a ridge penalty on all but the constant."""
    mean = rows.mean(axis=0)
    inputs = np.column_stack([np.ones(len(rows)), rows - mean])
    weights, penalty = np.zeros(inputs.shape[1]), np.diag([1e-6] + [ridge] * rows.shape[1])
    for _ in range(25):
        found = probability(rows, mean, weights)
        slope = inputs.T @ (importance * (found - labels)) + penalty @ weights
        curve = (inputs * (importance * found * (1 - found))[:, None]).T @ inputs + penalty
        weights = weights - np.linalg.solve(curve, slope)
    return mean, weights


def fit_score(labelled: DataFrame, most: int = SAMPLE) -> ToxicScore:
    """Fits on rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1; others are skipped).

    At most ``most`` documents of each label are read to the driver, an even sample by
    hashed id among those of bounded length; the scores follow the share of each label
    in all rows. Without toxic documents, scores are that share.
    """
    rows = labelled.where("toxic IN (0, 1)")
    share = {row.toxic: row.n for row in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    texts = {label: [words_of(row.text) for row in
                     rows.where((F.col("toxic") == label) & (F.length("text") <= SAMPLE_CHARS)).select("doc_id", "text")
                     .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()] for label in (1, 0)}
    plain = [word for words in texts[0] for word in words]
    plain = [window_of(plain[at]) for at in np.random.default_rng(0).permutation(len(plain))[:50_000]]
    told = [window_of(word) for word in telling_words(texts[1], texts[0])]
    size = len(THRESHOLDS) + 1
    model = ToxicScore(trained_dictionary(ORDINARY_BYTES, plain), trained_dictionary(TOXIC_BYTES, told), np.zeros(size), np.zeros(size + 1))
    toxic, ordinary = share.get(1, 0), share.get(0, 0)
    model.weights[0] = math.log((toxic + 0.5) / (ordinary + 0.5))
    if texts[1] and texts[0]:
        savings = Savings(model.ordinary, model.toxic)
        measured = np.array([savings.counts(words) for label in (1, 0) for words in texts[label]])
        labels = np.repeat([1.0, 0.0], [len(texts[1]), len(texts[0])])
        # Each row stands for as many as were left out of its label.
        importance = np.where(labels == 1, toxic / len(texts[1]), ordinary / len(texts[0])) * len(labels) / (toxic + ordinary)
        model.mean, model.weights = calibrate(measured, labels, importance)
    return model
