"""Short codes for vectors: every part of a vector is replaced by the nearest entry of a codebook.

Components are integers, so distances are exact and codes don't depend on how a
matrix product rounds. Integers are split into limbs so small that a product of two
limb matrices stays below 2^53, where double precision is exact; the products are put
together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantmetrics.session import allow_checkpoints

#: Integer steps per unit of a component, and vectors compared with a codebook at once.
STEPS, ROWS = 256, 8192


def complete(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as integers, by vector, part and position within the part.

    Vectors shorter than ``parts * width`` are filled up with zeros. Components are held
    within a range in which no sum of squares over a vector exceeds 64 bits.
    """
    most = int((2.0**62 / max(parts * width, 1)) ** 0.5 / 2)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    out = np.zeros((len(vectors), parts * width), np.int64)
    out[np.arange(parts * width) < lengths[:, None]] = np.clip(scaled, -most, most).astype(np.int64)
    return out.reshape(len(vectors), parts, width)


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as a sum of ``limb * 2^(bits * place)``, as doubles; all limbs but the last are from 0 to 2^bits - 1."""
    found = []
    while values.size and (values.max() >= 1 << bits or values.min() < -(1 << bits)):
        found.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*found, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of integer matrices without any rounding, if the result fits into 64 bits."""
    bits = (53 - max(left.shape[1], 1).bit_length()) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(limbs(left, bits)):
        for j, b in enumerate(limbs(right, bits)):
            total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each row, ties to the lower index, and its squared distance."""
    away = (entries**2).sum(axis=1) - 2 * exact_products(part, entries)
    index = away.argmin(axis=1)
    return index, away[np.arange(len(part)), index] + (part**2).sum(axis=1)


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, entry and position within the part."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def sums(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Per task: how many parts each entry is nearest to, and the sum of their components."""
        books = self.entries

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts, count, width = books.shape
            # Position 0 counts the rows; the components follow.
            totals = np.zeros((parts, count, width + 1), np.int64)
            for vectors in _in_blocks(batches):
                whole = whole_parts(vectors["vector"], parts, width)
                for part in range(parts):
                    index, _ = nearest_entries(whole[:, part], books[part])
                    # Sums over one block stay below 2^53, so this product is exact as well.
                    chosen = (index == np.arange(count)[:, None]).astype(np.float64)
                    totals[part, :, 1:] += (chosen @ whole[:, part].astype(np.float64)).astype(np.int64)
                    totals[part, :, 0] += np.bincount(index, minlength=count)
            part, entry, place = np.nonzero(totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(place.astype(np.int32)),
                 pa.array(totals[part, entry, place])], ["part", "entry", "place", "total"])
        return add

    def codes(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Adds each vector's code and the squared distance to what the code stands for."""
        books = self.entries

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts, _, width = books.shape
            for vectors in _in_blocks(batches):
                whole = whole_parts(vectors["vector"], parts, width)
                found = [nearest_entries(whole[:, part], books[part]) for part in range(parts)]
                index = np.stack([i for i, _ in found], axis=1).astype(np.uint8)
                error = reduce(np.add, (e for _, e in found))
                yield pa.RecordBatch.from_arrays(
                    [vectors["id"], vectors["label"], pa.array([row.tobytes().hex() for row in index], pa.string()), pa.array(error)],
                    ["id", "label", "code", "error"])
        return encode


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks:
    """Codebooks from rows of ``id`` and ``vector``, all complete.

    Every part starts with that part of the vectors with the smallest ids. Each round
    assigns all vectors and moves every entry to the mean of its parts, rounded down;
    unused entries stay. Tasks add up their own vectors, so only a row per entry and
    position is shuffled, and only the codebooks reach the driver.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hexadecimal digits per part, so there can be 1 to 256 entries")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(-(-longest // parts), 1)
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = whole_parts(pa.array([list(row.vector) for row in first], pa.list_(pa.float64())), parts, width)
    books = Codebooks(start.transpose(1, 0, 2).copy())
    for _ in range(rounds if first else 0):
        totals = (vectors.select("vector").mapInArrow(books.sums(), "part int, entry int, place int, total long")
                  .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toArrow())
        table = np.zeros((parts, len(first), width + 1), np.int64)
        table[tuple(totals[name].to_numpy() for name in ("part", "entry", "place"))] = totals["total"].to_numpy()
        used = table[:, :, :1] > 0
        books = Codebooks(np.where(used, table[:, :, 1:] // np.maximum(table[:, :, :1], 1), books.entries))
    return books


def vector_codes(rows: DataFrame, id_column: str, vector_column: str, label_column: str, parts: int = 16,
                 entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """Code of every vector, how far it is from the vector, and the codebooks.

    Returns ``id``, ``label``, ``code`` (two hexadecimal digits per part), ``error``
    (squared distance in steps of 1/256) and ``label_error`` (the sum of ``error`` over rows with
    an equal label, nulls together). Other columns are ignored. Rows whose vector is
    null or has null or non-finite components are left out. Rows with equal ids are kept;
    a null id counts as the greatest. Vectors shorter than the longest, or than a
    multiple of ``parts``, are filled up with zeros. Components beyond some 2^27
    steps (for 64 of them) count as that many. An empty table gives an empty result.
    """
    allow_checkpoints(rows.sparkSession)
    kept = rows.where(complete(F.col(vector_column))).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    books = fit_codebooks(kept, parts, entries, rounds)
    types = {field.name: field.dataType.simpleString() for field in kept.schema}
    coded = kept.mapInArrow(books.codes(), f"id {types['id']}, label {types['label']}, code string, error long").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label"), books
