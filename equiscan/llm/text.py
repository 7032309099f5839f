"""Whole texts as flat byte arrays, for numpy work inside Spark tasks.

Arrow hands a task many texts at once.  ``text_chunks`` cuts such a batch into
runs of bounded size, so that the temporary arrays of an operator stay small
however many or however long the rows are.  A single text is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.session import shared_dir, table_path

#: Bytes that separate words: space and the five ASCII controls from tab to carriage return.
WHITE_SPACE = b"\t\n\x0b\x0c\r "

CHUNK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, by any path that Spark's readers open."""
    return spark.read.parquet(table_path(tables_dir, name))


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from what was written."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fixed_sample(rows: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` distinct rows, those with the smallest hashes: the same on every run.

    Only hashes are sorted, so no task gathers the texts of other tasks.
    """
    draw = F.xxhash64(*rows.columns)
    last = rows.select(draw.alias("draw")).distinct().orderBy("draw").limit(size).agg(F.max("draw")).first()[0]
    return rows.where(draw <= F.lit(last)).distinct()


def doc_key(column: str = "doc_id") -> Column:
    """The document id with null as the smallest id, so that joins keep such rows."""
    return F.coalesce(F.col(column).cast("long"), F.lit(-(2 ** 63)).cast("long"))


def text_chunks(batch: pa.RecordBatch, column: str = "text",
                size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose texts hold about ``size`` bytes together."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    filled = np.cumsum(lengths, dtype=np.int64) // size
    cuts = np.flatnonzero(np.diff(filled)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def released(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``run`` with its freed memory returned to the system when its task ends.

    Worker processes outlive their tasks, and would keep it through the next stages.
    """

    def whole(batches: Batches) -> Batches:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim is not None:
                trim(0)

    return whole


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch in UTF-8, null as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


class Words:
    """The words of several texts, found together.

    ``data`` holds the letters of all words without the separators, ``start``
    and ``end`` delimit each word in it, and ``first[i]`` is the index of the
    first word of text ``i``, with a closing entry for the total.
    """

    def __init__(self, items: list[bytes], separators: bytes = WHITE_SPACE):
        lengths = np.fromiter(map(len, items), np.int64, len(items))
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        data = np.frombuffer(b"".join(items), np.uint8)
        table = np.zeros(256, bool)
        table[list(separators)] = True
        inside = ~table[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        self.data = data[inside]
        self.start = np.flatnonzero(begins[inside])
        self.end = np.flatnonzero(ends[inside]) + 1
        self.first = np.searchsorted(np.flatnonzero(begins), offsets)

    def spans(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Text number and first word of every run of ``width`` words within one text."""
        counts = np.diff(self.first)
        text = np.repeat(np.arange(len(counts)), counts)
        word = np.arange(len(text))
        whole = word + width <= self.first[1:][text]
        return text[whole], word[whole]


class SpanHash:
    """Hashes of runs of words, each found from two prefix sums.

    The letters of a run are the coefficients of a polynomial at an odd base,
    modulo 2**64.  The last letter of a word has values of its own, so that a
    run's hash depends on where its words end.
    """

    def __init__(self, seed: int):
        draw = np.random.default_rng(seed)
        self.base = int(draw.integers(1 << 62, 1 << 63)) * 2 + 1
        self.values = draw.integers(0, 1 << 64, 512, np.uint64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) <= size:
            size = max(size + 1, CHUNK_BYTES)
            for name, base in (("powers", self.base), ("inverses", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))

    def prefix(self, words: Words) -> np.ndarray:
        self._grow(len(words.data))
        letters = words.data.astype(np.int64)
        letters[words.end - 1] += 256
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(self.values[letters] * self.powers[:len(letters)], out=sums[1:])
        return sums

    def of(self, words: Words, prefix: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
        """The hash of the ``width`` words from each word in ``first``."""
        start = words.start[first]
        found = (prefix[words.end[first + width - 1]] - prefix[start]) * self.inverses[start]
        return mixed(found)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all of its bits; no two numbers meet."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
