"""Phrases whose words go together more often than their parts would by chance.

Every phrase counts, however it is spread over the corpus, but most word sequences are
rare and need no count of their own.  A sequence can't be frequent unless both sequences
without its first and without its last word are (Toivonen's method):

1. A sample of the documents proposes sequences, with a lowered threshold.
2. One pass over all documents counts the proposed sequences, and with them the negative
   border: those that weren't proposed although both of their parts were.
3. Where border sequences turn out to be frequent, the sample had missed them.  They join
   the proposals, and an expansion pass counts them and every longer sequence around them
   whose parts are proposed or new.  That closes the search: no frequent sequence is left
   uncounted.

The proposals travel as a bitmap of hashes that grows with their number up to a fixed
size.  A sequence that shares a bit with a proposal is counted without need, which
changes no result.  Border sequences, of which there are many, are counted by their
hashes; what is returned was counted by its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscan.llm.text import mixed, released, settle, text_chunks, texts

LONGEST = 5
LEAST_COUNT = 100
#: The part of the documents that proposes phrases.
SAMPLE = 1 / 16
#: A bitmap of proposals takes 2**27 bytes at most.
MOST_BITS = 30
#: Border phrases are counted by the upper 40 bits of their hashes.  Where two meet, both are counted again.
SHORT = ~((1 << 24) - 1) & ((1 << 64) - 1)
#: Text that a task counts at once; about twenty times as much memory is used meanwhile.
BLOCK_BYTES = 1 << 21

BETWEEN_WORDS, BETWEEN_PIECES = b" \t", b".,;:!?\n\x0b\x0c\r"

Batches = Iterator[pa.RecordBatch]


class _Words:
    """The words of some texts as numbers, with the places where a phrase can go on."""

    def __init__(self, items: list[bytes], langs: pa.Array):
        import xxhash

        offsets = np.cumsum([0, *map(len, items)])
        data = np.frombuffer(b"".join(items), np.uint8)
        kinds = np.zeros(256, np.int8)
        kinds[list(BETWEEN_WORDS)], kinds[list(BETWEEN_PIECES)] = 1, 2
        kind = kinds[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        inside = kind == 0
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        pieces = np.cumsum(kind == 2, dtype=np.int32)
        text = np.searchsorted(offsets, start, "right") - 1
        #: Whether the word after each word belongs to the same piece.
        self.joined = np.zeros(len(start), bool)
        self.joined[:-1] = (pieces[start[1:]] == pieces[end[:-1] - 1]) & (text[1:] == text[:-1])
        places = np.concatenate(([0], np.cumsum(end - start))).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(start), [
            None, pa.py_buffer(places), pa.py_buffer(data[inside])]).dictionary_encode()
        self.codes = words.indices.to_numpy().astype(np.int64)
        self.known = words.dictionary
        langs = langs.dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy()[text].astype(np.int64)

        def hashes(values: pa.Array) -> np.ndarray:
            return np.fromiter((xxhash.xxh64_intdigest(x) for x in values.to_pylist()), np.uint64, len(values))

        self._word_hash, self._lang_hash = hashes(self.known), hashes(self.langs)

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """A hash of the language and the ``size`` words from each place on."""
        value = self._lang_hash[self.lang[at]]
        for i in range(size):
            value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + self._word_hash[self.codes[at + i]])
        return value

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        parts = [self.known.take(pa.array(self.codes[at + i])) for i in range(size)]
        return pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]


Test = Callable[[np.ndarray], np.ndarray]


def _counted(words: _Words, longest: int, asked: Test, before: Test) -> Iterator[tuple]:
    """For each length: a place, the hash and the count of each phrase, and which ones to count.

    The last two values mark the asked and the border phrases that the pass over the proposals
    ``before`` has not counted.  That first pass ends at the border; a later one also counts
    what contains a new border phrase, so that no further one is needed.
    """
    later = before is not _nothing
    vocabulary = max(1, len(words.known))
    at = np.arange(len(words.codes))
    key = words.lang * vocabulary + words.codes
    seen = np.full(len(at), later)
    for size in range(1, longest + 1):
        if not len(at):
            return
        _, first, own, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        hashes = words.hashes(at[first], size)
        wanted, met = asked(hashes), seen[first]
        settled = met & before(hashes)
        border = ~wanted & ~met
        yield size, at[first], hashes, counts, wanted & ~settled, border
        number = np.zeros(len(words.codes) + 1, np.int64)
        goes_on, was_there = np.zeros(len(number), bool), np.zeros(len(number), bool)
        number[at], goes_on[at], was_there[at] = own, (wanted | (border & later))[own], settled[own]
        at = at[goes_on[at] & words.joined[at + size - 1]]
        at = at[goes_on[at + 1]]
        key = number[at] * vocabulary + words.codes[at + size]
        seen = was_there[at] & was_there[at + 1]


def _everything(hashes: np.ndarray) -> np.ndarray:
    return np.ones(len(hashes), bool)


def _nothing(hashes: np.ndarray) -> np.ndarray:
    return np.zeros(len(hashes), bool)


def _blocks(batches: Batches) -> Iterator[_Words]:
    for batch in batches:
        for chunk in text_chunks(batch, size=BLOCK_BYTES):
            yield _Words([text.lower() for text in texts(chunk)], chunk.column("lang"))


class _Proposals:
    """A set of phrases as a bitmap of their hashes, the same size for all that are compared."""

    def __init__(self, spark, hashes: DataFrame, bits: int, earlier: np.ndarray | None = None):
        cell = F.shiftrightunsigned("hash", 64 - bits) + 1
        rows = (hashes.groupBy(F.bitmap_bucket_number(cell).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")))
        self.bits = bits
        self.cells = np.zeros((1 << bits) // 8, np.uint8) if earlier is None else earlier.copy()
        for row in rows.toLocalIterator():  # as many bytes as the bitmap has, whatever the corpus
            own = np.frombuffer(bytes(row.bits), np.uint8)
            start = (row.part - 1) * len(own)
            self.cells[start:start + len(own)] |= own[:len(self.cells) - start]
        self.shared = spark.sparkContext.broadcast(self.cells)

    def test(self) -> Test:
        shared, bits = self.shared, self.bits

        def among(hashes: np.ndarray) -> np.ndarray:
            cell = (hashes >> np.uint64(64 - bits)).astype(np.int64)
            return (shared.value[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 > 0

        return among


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST,
                     sample: float = SAMPLE) -> DataFrame:
    """Every phrase that occurs ``least`` times in its language, and the number of all words.

    ``docs`` has ``lang`` and ``text``; other columns are left out.  A phrase is a run of up
    to ``longest`` words without punctuation or a line break between them; A to Z are
    lower-cased.  Overlapping occurrences all count.  Returns ``lang``, ``phrase`` (words
    joined by a space; null for the language's word total), ``size`` and ``count``.  A null
    language is ``und``, a null text has no words.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")

    def propose(batches: Batches) -> Batches:
        for words in _blocks(batches):
            for _, _, hashes, counts, *_ in _counted(words, longest, _everything, _nothing):
                yield pa.record_batch([hashes.view(np.int64), counts], ["hash", "count"])

    enough = max(2, int(least * sample / 2))
    proposed = settle(rows.sample(sample, seed=1).mapInArrow(released(propose), "hash long, count long")
                      .groupBy("hash").agg(F.sum("count").alias("count")).where(F.col("count") >= enough)
                      .select("hash"))
    bits = min(MOST_BITS, max(20, (16 * proposed.count()).bit_length()))
    asked = _Proposals(spark, proposed, bits)

    def counted(now: Test, before: Test) -> DataFrame:
        total = F.col("hash").isNull() & F.col("phrase").isNull()
        return settle(rows.mapInArrow(released(_count(longest, now, before)),
                                      "lang string, phrase string, hash long, count long")
                      .groupBy("lang", "phrase", "hash").agg(F.sum("count").alias("count"))
                      .where((F.col("count") >= least) | total))

    first = counted(asked.test(), _nothing)
    found, missed = first.where("hash is null"), first.where("hash is not null")
    if not missed.isEmpty():
        more = _Proposals(spark, missed, bits, asked.cells)
        found = found.unionByName(counted(more.test(), asked.test()))
    size = F.when(F.col("phrase").isNotNull(), F.size(F.split("phrase", " ")))
    return found.select("lang", "phrase", size.alias("size"), "count")


def _count(longest: int, asked: Test, before: Test) -> Callable[[Batches], Batches]:
    """Proposed phrases by their words, those of the border by their hash, and each language's words."""

    def rows(count: np.ndarray, lang=None, phrase=None, hashes=None) -> pa.RecordBatch:
        empty = pa.nulls(len(count), pa.string())
        return pa.record_batch(
            [lang if lang is not None else empty, phrase if phrase is not None else empty,
             hashes if hashes is not None else pa.nulls(len(count), pa.int64()), pa.array(count, pa.int64())],
            ["lang", "phrase", "hash", "count"])

    def count(batches: Batches) -> Batches:
        for words in _blocks(batches):
            if before is _nothing:
                yield rows(np.bincount(words.lang, minlength=len(words.langs)), words.langs)
            for size, at, hashes, counts, asked_now, border in _counted(words, longest, asked, before):
                if before is _nothing:
                    short = hashes[border] & np.uint64(SHORT)
                    yield rows(counts[border], hashes=pa.array(short.view(np.int64)))
                else:
                    asked_now |= border
                at = at[asked_now]
                yield rows(counts[asked_now], words.langs.take(pa.array(words.lang[at])), words.phrases(at, size))

    return count


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT, longest: int = LONGEST,
                 sample: float = SAMPLE) -> DataFrame:
    """The ``top`` phrases of each language whose words go together most.

    A phrase of ``a`` occurrences is cut in two where that makes it look least special:
    ``score`` is 1000 times ``a`` times the language's ``n`` words, by the occurrences ``l``
    and ``r`` of the parts, rounded down.  A phrase that never occurs outside a longer
    frequent one is left to that one.  Ties go to the more frequent phrase, then to the
    first in byte order.  Languages without a frequent phrase give no rows.
    """
    found = settle(frequent_phrases(docs, least, longest, sample))
    totals = found.where("phrase is null").groupBy("lang").agg(F.sum("count").alias("n"))
    phrases = found.where("phrase is not null").select("lang", "phrase", "size", F.col("count").alias("a"))
    several = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(start: str, size: str):
        return F.expr(f"array_join(slice(words, {start}, {size}), ' ')")

    inner = (several.where("size > 2")
             .select("lang", "a", "words", F.explode(F.expr("sequence(2, size - 1)")).alias("own"), "size")
             .select("lang", "a", "words", "own", F.explode(F.expr("sequence(1, size - own + 1)")).alias("start"))
             .groupBy("lang", part("start", "own").alias("phrase")).agg(F.max("a").alias("_longer")))
    alone = (several.join(inner, ["lang", "phrase"], "left")
             .where(F.col("_longer").isNull() | (F.col("_longer") < F.col("a"))))
    cuts = alone.select("lang", "phrase", "a", "words", "size",
                        F.explode(F.expr("sequence(1, size - 1)")).alias("cut")).select(
        "lang", "phrase", "a", "cut", part("1", "cut").alias("_left"), part("cut + 1", "size - cut").alias("_right"))
    left = phrases.select("lang", F.col("phrase").alias("_left"), F.col("a").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("_right"), F.col("a").alias("r"))
    # Products of counts pass 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div "
                   "(cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = (cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).join(totals, "lang")
              .withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
