"""Removal of passages that occur earlier in the corpus.

A window is ``width`` consecutive words of one document.  A word goes if any
window over it also starts earlier: in a document with a smaller id, or at an
earlier word of the same document.

1. *Sketch.*  A window stands for the smallest hash among its inner shingles.
   Neighbouring windows mostly share that shingle, so there are about seven
   times fewer shingles to count than windows.  Each task counts its shingles
   in the cells of a count-min sketch; the parts are merged cell range by cell
   range.  A cell never holds less than the true count.
2. *Exact grouping.*  A second pass keeps the windows whose shingle may occur
   twice in every row of the sketch.  Equal windows of one task meet there, and
   only the earliest goes on to be compared with those of other tasks, so a
   passage with millions of copies makes one row per task.
3. *Removal.*  The repeated windows return to their documents.

The sketch has a fixed size, which bounds what is broadcast.  A corpus that
fills it sends more windows to the exact step and gets the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscan.llm.text import WHITE_SPACE, SpanHash, Words, doc_key, mixed, released, text_chunks, texts

WIDTH = 20
ROWS = 2
#: Cells of a sketch row as a power of two; a merged row takes 2**(CELL_BITS - 3) bytes.
CELL_BITS = 27
#: A sketch is merged in ranges of 2**RANGE_BITS cells.
RANGE_BITS = 20
#: Windows that a task groups at once; each takes about 150 bytes meanwhile.
BLOCK = 1 << 18

Batches = Iterator[pa.RecordBatch]


def substring_dedup(docs: DataFrame, width: int = WIDTH, cell_bits: int = CELL_BITS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    Adds ``n_words`` (words before the cut) and ``n_removed``.  A text that
    loses nothing stays as it is; else its remaining stretches are joined by
    one space.  A null text stays null and has no words.  A null ``doc_id``
    comes before all others.  Rows that share an id share a place: neither of
    two equal texts with the same id is the earlier one.  Columns of ``docs``
    named ``n_words`` or ``n_removed`` are replaced.
    """
    repeats = repeated_windows(docs, width, cell_bits)
    cuts = (repeats.groupBy("_doc", "_check")
            .agg(F.collect_list(F.struct("start", "length")).alias("_cuts")))
    rest = docs.drop("n_words", "n_removed")
    keyed = rest.select(F.struct("*").alias("_row"), doc_key().alias("_doc"),
                        F.crc32(F.coalesce("text", F.lit(""))).alias("_check"))
    marked = (keyed.join(cuts.hint("shuffle_hash"), ["_doc", "_check"], "left")
              .select("_row", "_cuts"))
    out = rest.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})
    return marked.mapInArrow(released(_removal(width)), out.schema)


def repeated_windows(docs: DataFrame, width: int = WIDTH, cell_bits: int = CELL_BITS) -> DataFrame:
    """Runs of ``length`` windows from word ``start`` on that occur earlier.

    ``_doc`` and ``_check`` name the document by id and text checksum.
    """
    spark = docs.sparkSession
    keyed = docs.select(doc_key().alias("_doc"), "text")
    inner = max(1, (2 * width) // 5)
    cells = keyed.select("text").mapInArrow(
        released(_count_shingles(width, inner, cell_bits)), "part int, once binary, twice binary")
    merged = (cells.repartition(F.col("part")).sortWithinPartitions("part")
              .mapInArrow(_merge_cells(min(RANGE_BITS, cell_bits)), "part int, cells binary"))
    sketch = np.zeros((ROWS << cell_bits) // 8, np.uint8)
    step = (1 << min(RANGE_BITS, cell_bits)) // 8
    for row in merged.collect():  # as many rows and bytes as the sketch has, whatever the corpus
        sketch[row.part * step:(row.part + 1) * step] = np.frombuffer(row.cells, np.uint8)
    shared = spark.sparkContext.broadcast(sketch)

    found = keyed.mapInArrow(
        released(_candidate_windows(width, inner, cell_bits, lambda: shared.value)),
        "a long, b long, _doc long, _check long").repartition(F.col("a"))
    # b is the window's first word and more of its hash; its sign marks a settled run, with the length instead.
    known, start = F.col("b") < 0, F.shiftright(F.col("b").bitwiseAND((1 << 63) - 1), 32)
    rest = F.col("b").bitwiseAND((1 << 32) - 1)
    place = F.struct("_doc", start.alias("start"))
    earliest = F.min(place).over(Window.partitionBy("a", rest))
    return (found.withColumn("_earliest", earliest).where(known | (place > F.col("_earliest")))
            .select("_doc", "_check", start.cast("int").alias("start"),
                    F.when(known, rest).otherwise(1).cast("int").alias("length")))


def _shingles(words: Words, hashing: SpanHash, prefix: np.ndarray, width: int,
              inner: int) -> tuple[np.ndarray, ...]:
    """Of each window: text, first word, hash and place of its smallest inner shingle."""
    text, first = words.spans(width)
    if not len(text):
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(0, np.uint64), empty
    total = len(words.start)
    value = np.full(total, np.iinfo(np.uint64).max)
    value[:total - inner + 1] = hashing.of(words, prefix, np.arange(total - inner + 1), inner)
    place = np.arange(total)
    span, reach = width - inner + 1, 1
    while reach < span:  # the smallest of the next `reach` shingles, the leftmost of equal ones
        step = min(reach, span - reach)
        later = value[step:] < value[:-step]
        place = np.concatenate((np.where(later, place[step:], place[:-step]), place[-step:]))
        value = np.concatenate((np.where(later, value[step:], value[:-step]), value[-step:]))
        reach += step
    return text, first, value[first], place[first]


def _cells(value: np.ndarray, cell_bits: int) -> Iterator[np.ndarray]:
    """The cell of each hash in every row of the sketch, rows one after another."""
    for row in range(ROWS):
        cell = mixed(value + np.uint64(row)) >> np.uint64(64 - cell_bits)
        yield cell.astype(np.int64) + (row << cell_bits)


def _count_shingles(width: int, inner: int, cell_bits: int) -> Callable[[Batches], Batches]:
    def count(batches: Batches) -> Batches:
        hashing, held, size = SpanHash(1), [], 0
        for batch in batches:
            for chunk in text_chunks(batch):
                words = Words(texts(chunk))
                _, _, value, place = _shingles(words, hashing, hashing.prefix(words), width, inner)
                new = np.concatenate(([True], place[1:] != place[:-1]))[:len(place)]
                held.append(value[new])
                size += len(held[-1])
                if size >= BLOCK:
                    yield counted(held)
                    held, size = [], 0
        if size:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        range_bits = min(RANGE_BITS, cell_bits)
        cells, times = np.unique(np.concatenate([*_cells(np.concatenate(held), cell_bits)]),
                                 return_counts=True)
        parts, starts = np.unique(cells >> range_bits, return_index=True)
        rows = []
        for part, start, end in zip(parts, starts, [*starts[1:], len(cells)], strict=True):
            own = (cells[start:end] & ((1 << range_bits) - 1)).astype(np.uint32)
            more = times[start:end] > 1
            rows.append((part, own[~more].tobytes(), own[more].tobytes()))
        part, once, twice = zip(*rows, strict=True)
        return pa.record_batch([pa.array(part, pa.int32()), pa.array(once, pa.binary()),
                                pa.array(twice, pa.binary())], ["part", "once", "twice"])

    return count


def _merge_cells(range_bits: int) -> Callable[[Batches], Batches]:
    """Add up the counts of a cell range; keep a bit for each cell that reaches two."""

    def merge(batches: Batches) -> Batches:
        part, counts = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    if part is not None:
                        yield packed(part, counts)
                    part, counts = row["part"], np.zeros(1 << range_bits, np.uint8)
                once = np.frombuffer(row["once"], np.uint32)
                counts[once] = np.minimum(counts[once] + 1, 2)
                counts[np.frombuffer(row["twice"], np.uint32)] = 2
        if part is not None:
            yield packed(part, counts)

    def packed(part: int, counts: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(counts > 1, bitorder="little").tobytes()
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([bits], pa.binary())],
                               ["part", "cells"])

    return merge


def _candidate_windows(width: int, inner: int, cell_bits: int,
                       sketch: Callable[[], np.ndarray]) -> Callable[[Batches], Batches]:
    def find(batches: Batches) -> Batches:
        import zlib

        repeated, first_hash, second_hash = sketch(), SpanHash(1), SpanHash(2)
        held, size = [], 0
        for batch in batches:
            for chunk in text_chunks(batch):
                items = texts(chunk)
                words = Words(items)
                prefix = first_hash.prefix(words)
                text, first, value, _ = _shingles(words, first_hash, prefix, width, inner)
                maybe = np.ones(len(text), bool)
                for cell in _cells(value, cell_bits):
                    maybe &= (repeated[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 > 0
                if not maybe.any():
                    continue
                text, first = text[maybe], first[maybe]
                docs = chunk.column("_doc").to_numpy(zero_copy_only=False)
                checks = np.fromiter(map(zlib.crc32, items), np.int64, len(items))
                held.append((first_hash.of(words, prefix, first, width).view(np.int64),
                             (second_hash.of(words, second_hash.prefix(words), first, width)
                              >> np.uint64(32)).view(np.int64),
                             docs[text], first - words.first[text], checks[text]))
                size += len(text)
                if size >= BLOCK:
                    yield from grouped(held)
                    held, size = [], 0
        if size:
            yield from grouped(held)

    def grouped(held: list[tuple[np.ndarray, ...]]) -> Batches:
        """The earliest of equal windows, then runs of windows that are later ones."""
        given = [np.concatenate(x) for x in zip(*held, strict=True)]
        held.clear()
        order = np.lexsort((given[3], given[2], given[1], given[0]))
        a, b, doc, start, check = (x[order] for x in given)
        new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        head = np.flatnonzero(new)[np.cumsum(new) - 1]
        known = (doc != doc[head]) | (start != start[head])
        # In the order of the documents, ids and checksums repeat from row to row and pack well.
        a, b, *place = (x[np.sort(order[~known])] for x in given)
        yield rows(a, place[1] << 32 | b, place[0], place[2])
        if known.any():
            doc, start, check = doc[known], start[known], check[known]
            order = np.lexsort((start, check, doc))
            doc, start, check = doc[order], start[order], check[order]
            new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (check[1:] != check[:-1])
                                  | (start[1:] != start[:-1] + 1)))
            begin = np.flatnonzero(new)
            length = np.diff([*begin, len(new)])
            doc, start, check = doc[begin], start[begin], check[begin]
            # A settled run needs no partner, so any well spread key will do.
            key = mixed(doc.view(np.uint64) + start.astype(np.uint64)).view(np.int64)
            yield rows(key, (start << 32 | length) + np.iinfo(np.int64).min, doc, check)

    def rows(a, b, doc, check) -> pa.RecordBatch:
        return pa.record_batch([a, b, doc, check], ["a", "b", "_doc", "_check"])

    return find


def _removal(width: int) -> Callable[[Batches], Batches]:
    def remove(batches: Batches) -> Batches:
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch.column("_row"))
            for chunk in text_chunks(rows.append_column("_cuts", batch.column("_cuts"))):
                kept, n_words, n_removed = [], [], []
                columns = chunk.columns
                for text, own in zip(texts(chunk), columns.pop().to_pylist(), strict=True):
                    words = text.split()
                    n_words.append(len(words))
                    n_removed.append(0)
                    if own:
                        text, n_removed[-1] = without(text, words, own)
                    kept.append(text)
                names = rows.schema.names
                old = columns[at := names.index("text")]
                null = old.is_null().to_numpy(zero_copy_only=False)
                columns[at] = pa.array(kept, pa.binary(), mask=null).cast(old.type)
                columns += [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [*names, "n_words", "n_removed"])

    def without(text: bytes, words: list[bytes], cuts: list[dict]) -> tuple[bytes, int]:
        depth = np.zeros(len(words) + 1, np.int64)
        for cut in cuts:
            depth[cut["start"]] += 1
            depth[cut["start"] + cut["length"] + width - 1] -= 1
        stays = np.cumsum(depth[:-1]) == 0
        if stays.all():
            return text, 0
        spans = Words([text])
        # Places of the words in the text itself, to keep the line breaks of what stays.
        inside = ~np.isin(np.frombuffer(text, np.uint8), np.frombuffer(WHITE_SPACE, np.uint8))
        place = np.flatnonzero(inside)
        begin, end = place[spans.start], place[spans.end - 1] + 1
        edges = np.flatnonzero(np.diff(np.concatenate(([False], stays, [False]))))
        runs = (text[begin[i]:end[j - 1]] for i, j in zip(edges[::2], edges[1::2], strict=True))
        return b" ".join(runs), int((~stays).sum())

    return remove
