"""Near-duplicate documents by SimHash fingerprints within a few bits.

Every document gets a 64-bit fingerprint from the hashes of its word shingles.
Two fingerprints link when they differ in at most ``max_bits`` bits, and linked
documents form a component.

Links are found by the generalised pigeonhole principle.  The bits are dealt
into m groups, each with a threshold of its own, and the thresholds sum to
``max_bits - m + 1``.  Two fingerprints within ``max_bits`` bits then agree
within the threshold in at least one group, so probing each group up to its
threshold finds every link.  Correlated bits share a group, and a dynamic
program picks the thresholds with the fewest expected candidates.  Both use
statistics of all fingerprints; they change the work, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.llm.components import connected_components
from equiscan.llm.text import doc_key, settle, texts

BITS = 64
SEED = 42
#: Cost of one key sent to the join, in candidate pairs checked.
KEY_COST = 20
#: A group that takes more keys than this for each fingerprint is not considered.
MOST_KEYS = 600

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Probe:
    """Bits of one group, as a mask, and the distance up to which it is probed."""

    mask: int
    threshold: int


def simhash_components(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest document id that links lead to, the own
    one included.  Null and wordless texts have fingerprint 0 and link like any
    other.  Rows with the same id count as one document.  A null id comes before
    all others: its component is null.
    """
    prints = settle(docs.select(doc_key().alias("doc_id"), "text").mapInArrow(
        _fingerprints(shingle), "doc_id long, fingerprint long"))
    unique = settle(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    linked = connected_components(fingerprint_links(unique, max_bits).unionByName(
        _shared_ids(prints, unique)))
    classes = (unique.join(linked, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    real = lambda c: F.when(F.col(c) != -(2 ** 63), F.col(c)).alias(c)
    return prints.join(classes, "fingerprint").select(real("doc_id"), "fingerprint", real("component_id"))


def keep_one_per_component(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each component of near-duplicates: that with the smallest id.

    Every row is a document of its own, also where ids are null or repeated:
    only fingerprints link rows.  A null id comes before all others, and of
    rows with the same id the one with the smallest text hash stays.
    """
    check = F.xxhash64("text")
    prints = docs.select(doc_key().alias("_doc"), check.alias("_check"), "text").mapInArrow(
        _fingerprints(shingle), "_doc long, _check long, fingerprint long")
    unique = settle(prints.groupBy("fingerprint").agg(F.min(F.struct("_doc", "_check")).alias("first"))
                    .withColumn("node", F.col("fingerprint")))
    linked = connected_components(fingerprint_links(unique, max_bits))
    first = (unique.join(linked, "node", "left").groupBy(F.coalesce("component", "node"))
             .agg(F.min("first").alias("first")).select("first.*"))
    rows = docs.select(F.struct("*").alias("_row"), doc_key().alias("_doc"), check.alias("_check"))
    return rows.join(first, ["_doc", "_check"]).dropDuplicates(["_doc", "_check"]).select("_row.*")


def _fingerprints(shingle: int) -> Callable[[Batches], Batches]:
    """Put the fingerprint of ``text``, the last column, in its place."""
    def fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            found = np.fromiter((fingerprint(x, shingle) for x in texts(batch)), np.uint64, batch.num_rows)
            yield pa.record_batch([*batch.columns[:-1], pa.array(found.view(np.int64))],
                                  [*batch.schema.names[:-1], "fingerprint"])

    return fingerprints


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The bits set in more than half of the hashes of the text's word shingles."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _shared_ids(prints: DataFrame, unique: DataFrame) -> DataFrame:
    """Links between the fingerprints of rows that share a document id."""
    shared = prints.groupBy("doc_id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y"))
    several = shared.where("x < y").select("doc_id")
    return (prints.join(several, "doc_id").join(unique, "fingerprint")
            .select(F.col("doc_id").alias("a"), F.col("node").alias("b")).where("a != b"))


def fingerprint_links(unique: DataFrame, max_bits: int) -> DataFrame:
    """Nodes ``a`` and ``b`` of every two fingerprints within ``max_bits`` bits.

    ``unique`` holds each ``fingerprint`` once, with its ``node``.
    """
    count, ones = bit_statistics(unique)
    probes = plan_probes(count, ones, max_bits)
    signed = lambda x: int(np.array(x, np.uint64).view(np.int64))
    keys, reach = [], []
    for group, probe in enumerate(probes):
        own = F.col("fingerprint").bitwiseAND(F.lit(signed(probe.mask)))
        keys.append(_key(group, own))
        places = [i for i in range(BITS) if probe.mask >> i & 1]
        for size in range(probe.threshold + 1):
            for flipped in combinations(places, size):
                reach.append(_key(group, own.bitwiseXOR(F.lit(signed(sum(1 << i for i in flipped))))))
    stored = unique.select(F.col("fingerprint").alias("x"), F.col("node").alias("a"),
                           F.explode(F.array(*keys)).alias("key")).select("x", "a", "key.*")
    probing = unique.select(F.col("fingerprint").alias("y"), F.col("node").alias("b"),
                            F.explode(F.array(*reach)).alias("key")).select("y", "b", "key.*")
    close = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits
    return (stored.join(probing, ["group", "bits"]).where((F.col("x") < F.col("y")) & close)
            .select("a", "b"))


def _key(group: int, bits: Column) -> Column:
    return F.struct(F.lit(group).alias("group"), bits.alias("bits"))


def bit_statistics(unique: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have both bits i and j set."""

    def together(batches: Batches) -> Batches:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False))
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        yield pa.record_batch([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])

    sums = unique.select("fingerprint").mapInArrow(together, "cell long, n long").groupBy("cell").sum("n")
    ones = np.zeros(BITS * BITS)
    for cell, n in sums.collect():  # 64 x 64 rows
        ones[cell] = n
    return unique.count(), ones.reshape(BITS, BITS)


def plan_probes(count: int, ones: np.ndarray, max_bits: int) -> list[Probe]:
    """The groups and thresholds with the least expected work for ``count`` fingerprints."""
    share = np.diag(ones) / max(count, 1)
    spread = np.sqrt(np.outer(share * (1 - share), share * (1 - share)))
    linked = np.abs(ones / max(count, 1) - np.outer(share, share)) / np.maximum(spread, 1e-9)
    differ = 2 * share * (1 - share)
    best = (np.inf, [])
    for m in range(1, max_bits + 2):
        groups = correlated_groups(linked, m)
        costs = [[_cost(count, differ[g], t) for t in range(-1, max_bits + 1)] for g in groups]
        best = min(best, _allocate(costs, max_bits - m + 1, groups), key=lambda x: x[0])
    return best[1]


def correlated_groups(linked: np.ndarray, m: int) -> list[list[int]]:
    """Deal the bits into m groups of nearly equal size, each next to the bits it goes with."""
    left, groups = set(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), m)):
        group = [max(left, key=lambda i: (linked[i, list(left)].sum(), -i))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda i: (linked[i, group].sum(), -i)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def _cost(count: int, differ: np.ndarray, threshold: int) -> float:
    """Keys and expected candidates of probing a group up to ``threshold`` (-1: not at all)."""
    if threshold < 0:
        return 0.0
    keys = sum(comb(len(differ), i) for i in range(threshold + 1))
    if keys > MOST_KEYS:
        return np.inf
    chance = np.array([1.0])  # of each distance between two fingerprints in this group
    for p in differ:
        chance = np.convolve(chance, [1 - p, p])
    return KEY_COST * count * keys + count * count / 2 * chance[:threshold + 1].sum()


def _allocate(costs: list[list[float]], total: int, groups: list[list[int]]) -> tuple[float, list[Probe]]:
    """Thresholds from -1 up, with the given sum and the least cost."""
    reached = {0: (0.0, [])}
    for own in costs:
        ahead: dict[int, tuple[float, list[int]]] = {}
        for done, (cost, chosen) in reached.items():
            for threshold, more in enumerate(own, -1):
                new = (cost + more, [*chosen, threshold])
                ahead[done + threshold] = min(ahead.get(done + threshold, (np.inf, [])), new)
        reached = ahead
    cost, chosen = reached.get(total, (np.inf, []))
    return cost, [Probe(sum(1 << i for i in g), t) for g, t in zip(groups, chosen, strict=False) if t >= 0]
