"""Exact top-k search by BM25 over shards of an inverted index.

The documents are cut into shards of bounded size, each with an inverted index
of its own.  Corpus size, mean length and document frequencies are counted over
all shards, so scores of different shards compare, and the best ``k`` of each
shard merge into the exact best ``k`` of all.

Within a shard, a query's rarer terms are read first, from their postings.  The
frequent terms add little each, and the most they can add within a block of
documents is known.  Only documents that this could lift to the k-th best score
are scored to the end.  A first look at a part of the shards tells what score a
document needs, so most shards return few documents or none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscan.llm.text import SpanHash, Words, doc_key, settle, text_chunks, texts

K1, B = 1.2, 0.75
SHARD_DOCS = 4096
#: Documents that share upper bounds.
BLOCK_DOCS = 64
#: A term in at least one in so many of a shard's documents is frequent.
FREQUENT = 8
#: One in so many shards is looked at first.
FIRST_LOOK = 8
#: Query terms that are broadcast at once; more queries are answered in turns.
TURN_TERMS = 2_000_000
#: Everything but digits, letters and what lies beyond ASCII separates words.
SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())
#: Scores are compared to this many decimals, so that equal texts tie.
DECIMALS = 9

INDEX = "ids binary, lengths binary, terms binary, starts binary, docs binary, times binary"
Batches = Iterator[pa.RecordBatch]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows of ``docs`` for each row of ``queries``, both ``doc_id``, ``text``.

    Returns ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.  A query is
    the set of its text's words in lower case.  Ties go to the smaller id.  Only
    documents that share a word with the query are returned, so a null or empty
    query finds nothing.  A null id is returned as null.
    """
    index = settle(docs.select(doc_key().alias("doc_id"), "text").mapInArrow(_build_shards, INDEX))
    count = int(index.agg(F.sum(F.length("ids"))).first()[0] or 0) // 8
    counts = index.select("terms", "starts").mapInArrow(_frequencies, "term long, n long")
    frequency = counts.groupBy("term").agg(F.sum("n").alias("n"))
    asked = (queries.select(doc_key().alias("doc_id"), "text").mapInArrow(_query_terms, "query_id long, term long")
             .distinct())
    words = index.select("lengths").mapInArrow(_total_length, "n long").agg(F.sum("n")).first()[0] or 0
    idf = F.log1p((F.lit(count) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = settle(asked.join(frequency, "term").select("query_id", "term", idf.alias("weight")))

    turns = max(1, ceil(weighted.count() / TURN_TERMS))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    found = None
    for turn in range(turns):
        own = weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(turns)) == turn).toArrow()
        own = own.sort_by([("query_id", "ascending"), ("term", "ascending")])
        shared = docs.sparkSession.sparkContext.broadcast([x.to_numpy() for x in own.columns])
        kind, mean = "query_id long, doc_id long, score double", words / max(count, 1)
        few = index.where(F.pmod(F.xxhash64("ids"), F.lit(FIRST_LOOK)) == 0)
        met = few.mapInArrow(_search_shards(shared, None, mean, k), kind)
        needed = (met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
                  .select("query_id", "score").toArrow().sort_by("query_id"))
        floor = docs.sparkSession.sparkContext.broadcast([x.to_numpy() for x in needed.columns])
        part = index.mapInArrow(_search_shards(shared, floor, mean, k), kind)
        found = part if found is None else found.union(part)
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    none = F.lit(-(2 ** 63))
    return ranked.select(F.nullif("query_id", none).alias("query_id"), "rank",
                         F.nullif("doc_id", none).alias("doc_id"), "score")


def _words(chunk: pa.RecordBatch, hashing: SpanHash) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every word."""
    words = Words([x.lower() for x in texts(chunk)], SEPARATORS)
    row, first = words.spans(1)
    return row, hashing.of(words, hashing.prefix(words), first, 1)


def _query_terms(batches: Batches) -> Batches:
    hashing = SpanHash(3)
    for batch in batches:
        for chunk in text_chunks(batch):
            row, term = _words(chunk, hashing)
            ids = chunk.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.record_batch([pa.array(ids[row]), pa.array(term.view(np.int64))], ["query_id", "term"])


def _build_shards(batches: Batches) -> Batches:
    hashing, ids, rows, terms = SpanHash(3), [], [], []
    size = 0
    for batch in batches:
        for chunk in text_chunks(batch):
            row, term = _words(chunk, hashing)
            ids.append(chunk.column("doc_id").to_numpy(zero_copy_only=False))
            rows.append(row + size)
            terms.append(term)
            size += chunk.num_rows
            if size >= SHARD_DOCS:
                yield _shard(*map(np.concatenate, (ids, rows, terms)))
                ids, rows, terms, size = [], [], [], 0
    if size:
        yield _shard(*map(np.concatenate, (ids, rows, terms)))


def _shard(ids: np.ndarray, rows: np.ndarray, terms: np.ndarray) -> pa.RecordBatch:
    lengths = np.bincount(rows, minlength=len(ids)).astype(np.int32)
    order = np.argsort(terms, kind="stable")  # rows stay in order within a term
    rows, terms = rows[order], terms[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
    place = np.flatnonzero(new)
    times = np.diff([*place, len(terms)]).astype(np.int32)
    terms, starts = np.unique(terms[place], return_index=True)
    columns = (ids, lengths, terms, np.append(starts, len(place)).astype(np.int32),
               rows[place].astype(np.int32), times)
    return pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in columns],
                           [x.split()[0] for x in INDEX.split(", ")])


def _frequencies(batches: Batches) -> Batches:
    for batch in batches:
        for terms, starts in zip(batch.column("terms"), batch.column("starts"), strict=True):
            yield pa.record_batch([pa.array(np.frombuffer(terms.as_py(), np.int64)),
                                   pa.array(np.diff(np.frombuffer(starts.as_py(), np.int32)).astype(np.int64))],
                                  ["term", "n"])


def _total_length(batches: Batches) -> Batches:
    for batch in batches:
        sums = [int(np.frombuffer(x.as_py(), np.int32).sum(dtype=np.int64)) for x in batch.column("lengths")]
        yield pa.record_batch([pa.array(sums, pa.int64())], ["n"])


@dataclass
class Shard:
    """Postings by term with what each adds to a score; frequent terms as rows over all documents."""

    ids: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    gains: np.ndarray
    row: np.ndarray
    dense: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, row: dict, mean_length: float) -> Shard:
        def read(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(row[name], kind)

        ids, docs, times, starts = (read("ids", np.int64), read("docs", np.int32), read("times", np.int32),
                                    read("starts", np.int32))
        norm = K1 * (1 - B + B * read("lengths", np.int32) / max(mean_length, 1e-9))
        gains = times * (K1 + 1) / (times + norm[docs])
        frequent = np.flatnonzero(np.diff(starts) * FREQUENT >= len(ids))
        place = np.full(len(starts) - 1, -1)
        place[frequent] = np.arange(len(frequent))
        dense = np.zeros((len(frequent), -(-len(ids) // BLOCK_DOCS) * BLOCK_DOCS))
        for i, term in enumerate(frequent):
            own = slice(starts[term], starts[term + 1])
            dense[i, docs[own]] = gains[own]
        most = dense.reshape(len(frequent), -1, BLOCK_DOCS).max(2)
        return cls(ids, read("terms", np.int64).view(np.uint64), starts, docs, gains, place, dense, most)

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """The best documents of one query that reach ``floor``, and their scores."""
        if not len(self.terms):
            return self.ids[:0], np.zeros(0)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = self.terms[at] == terms
        at, weights = at[here], weights[here]
        rare = self.row[at] < 0
        score = self._rare(at[rare], weights[rare])
        rows, weights = self.row[at[~rare]], weights[~rare]
        if len(score) > k:
            floor = max(floor, np.partition(score, -k)[-k])
        floor -= 10.0 ** -DECIMALS
        room = weights @ self.most[rows]
        maybe = np.flatnonzero(score + np.repeat(room, BLOCK_DOCS)[:len(score)] >= floor)
        score = np.round(score[maybe] + weights @ self.dense[rows[:, None], maybe], DECIMALS)
        good = (score > 0) & (score >= floor)
        ids, score = self.ids[maybe[good]], score[good]
        order = np.lexsort((ids, -score))[:k]
        return ids[order], score[order]

    def _rare(self, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the postings of some terms add to each document."""
        size = self.starts[at + 1] - self.starts[at]
        place = np.arange(size.sum()) + np.repeat(self.starts[at] - np.cumsum(size) + size, size)
        return np.bincount(self.docs[place], self.gains[place] * np.repeat(weights, size), len(self.ids))


def _search_shards(queries: Broadcast, floors: Broadcast | None, mean_length: float,
                   k: int) -> Callable[[Batches], Batches]:
    """Search every shard; ``floors`` holds query ids and the score that each needs."""

    def run(batches: Batches) -> Batches:
        query, term, weight = queries.value
        edge = np.flatnonzero(np.concatenate(([True], query[1:] != query[:-1], [True]))) if len(query) else [0]
        term = term.view(np.uint64)
        floor = dict(zip(*(x.tolist() for x in floors.value), strict=True)) if floors else {}
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard.of(batch.slice(row, 1).to_pylist()[0], mean_length)
                found = [(query[i], *shard.top(term[i:j], weight[i:j], k, floor.get(int(query[i]), 0.0)))
                         for i, j in zip(edge[:-1], edge[1:], strict=True)]
                if found:
                    yield pa.record_batch(
                        [pa.array(np.repeat([x[0] for x in found], [len(x[1]) for x in found])),
                         pa.array(np.concatenate([x[1] for x in found])),
                         pa.array(np.concatenate([x[2] for x in found]))], ["query_id", "doc_id", "score"])

    return run
