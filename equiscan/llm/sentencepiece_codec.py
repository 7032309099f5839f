"""Encoding texts into SentencePiece BPE ids and decoding them, many words at once.

The model file gives the pieces and their scores; the merging is done here on
flat numpy arrays.  No piece of such a vocabulary has a space after another
letter, so a text falls into words that are encoded on their own, each distinct
word once for many texts.  In each round every word finds its best pair of
neighbouring symbols, merges it, and the arrays close up; words without a pair
that forms a piece are done.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from equiscan.llm.text import released, text_chunks

MODEL = "piece_bpe_32k.model"
#: A space inside the model's pieces.
MARK = "▁"
#: Distinct words whose ids a worker process keeps before it starts afresh.
REMEMBERED = 100_000
_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")

Batches = Iterator[pa.RecordBatch]


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode(docs: DataFrame, model: str | None = None, decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the ids of the whole ``text`` with begin and end.

    A null text counts as empty.  A column of ``docs`` named ``ids`` is replaced.  With
    ``decoded`` the text becomes what its ids stand for, in the same pass.
    ``model`` is the model file; its bytes travel with the tasks, so only the
    driver needs the file.
    """
    with open(model or default_model(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rest = docs.drop("ids")
    out = T.StructType([*rest.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rest.mapInArrow(released(_encoding(lambda: shared.value, decoded)), out)


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for; null ids stay null."""
    with open(model or default_model(), "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())
    rest = encoded.drop("decoded")
    out = T.StructType([*rest.schema, T.StructField("decoded", T.StringType())])
    return rest.mapInArrow(released(_decoding(lambda: shared.value)), out)


def _encoding(model: Callable[[], bytes], decoded: bool) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        pieces = pieces_of(model())
        pieces.forget()
        for batch in batches:
            for chunk in text_chunks(batch, size=2 << 20):
                items = [x or "" for x in chunk.column("text").to_pylist()]
                ids, offsets = pieces.encode(items)
                names, columns = chunk.schema.names, chunk.columns
                if decoded:
                    texts = [pieces.decode(ids[i:j]) for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
                    columns[names.index("text")] = pa.array(texts, pa.string())
                column = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*columns, column], [*names, "ids"])
        pieces.forget()

    return run


def _decoding(model: Callable[[], bytes]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        pieces = pieces_of(model())
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                chunk = batch.slice(start, 500)
                texts = [None if x.values is None else pieces.decode(x.values.to_numpy())
                         for x in chunk.column("ids")]
                column = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays([*chunk.columns, column],
                                                 [*chunk.schema.names, "decoded"])

    return run


@cache
def pieces_of(model: bytes) -> Pieces:
    """The vocabulary of a model, built once in each worker process."""
    return Pieces(model)


class Pieces:
    """The vocabulary of a BPE model with byte fallback, as arrays."""

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        self.bos, self.eos = source.bos_id(), source.eos_id()
        names = [source.id_to_piece(i) for i in range(size)]
        special = [source.is_control(i) or source.is_unknown(i) or source.is_unused(i)
                   for i in range(size)]
        byte = [source.is_byte(i) for i in range(size)]
        self.byte_id = {int(names[i][1:-1], 16): i for i in range(size) if byte[i]}
        self.surface = [b"" if special[i] else bytes([int(names[i][1:-1], 16)]) if byte[i]
                        else names[i].replace(MARK, " ").encode() for i in range(size)]
        ids = {names[i]: i for i in range(size) if not special[i] and not byte[i]}
        # Equal scores have equal ranks: the leftmost pair goes first among them.
        score = np.array([source.get_score(i) for i in range(size)])
        rank = np.unique(-score, return_inverse=True)[1]
        self.letter = np.full(0x110000, -1, np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                self.letter[ord(name)] = i
        pairs = [(ids[name[:cut]], ids[name[cut:]], i) for name, i in ids.items()
                 for cut in range(1, len(name)) if name[:cut] in ids and name[cut:] in ids]
        left, right, joined = np.array(pairs, np.int64).T
        order = np.argsort(left * size + right)
        self.pair_key = (left * size + right)[order]
        self.pair_id = joined[order].astype(np.int32)
        self.size, self.rank = size, rank.astype(np.int32)
        # All occurrences of a pair merge in one round unless the new piece could at once
        # take part in a merge that ranks no later; then only the leftmost one does.
        self.alone = np.zeros(size, bool)
        for part in (left, right):
            self.alone[part[rank[joined] <= rank[part]]] = True
        self.forget()

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or -1."""
        key = left.astype(np.int64) * self.size + right
        key[(left < 0) | (right < 0)] = -1
        at = np.minimum(np.searchsorted(self.pair_key, key), len(self.pair_key) - 1)
        return np.where(self.pair_key[at] == key, self.pair_id[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and each word's number of ids."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int64, len(words)))
        symbol = self.letter[codes]
        # Letters outside the vocabulary never merge; -2 - code keeps them until the end.
        symbol = np.where(symbol < 0, -2 - codes.astype(np.int64), symbol).astype(np.int32)
        none = np.iinfo(np.int32).max
        joined = np.append(self._pairs(symbol[:-1], symbol[1:]), np.int32(-1))[:len(symbol)]
        joined[:-1][word[1:] != word[:-1]] = -1
        done = []
        while len(symbol):
            rank = np.where(joined < 0, none, self.rank[joined])
            begin = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            length = np.diff([*begin, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, begin), length)
            open_ = best < none
            if not open_.all():
                done.append((word[~open_], symbol[~open_]))
                word, symbol, joined, rank, best = (x[open_] for x in (word, symbol, joined, rank, best))
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == best)
            # Of pairs that overlap, every second one from the left can merge.
            run = np.concatenate(([True], np.diff(hit) != 1))
            hit = hit[(np.arange(len(hit)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            first = np.concatenate(([True], np.diff(word[hit]) != 0))
            lone = self.alone[joined[hit]]
            alone = lone[np.flatnonzero(first)[np.cumsum(first) - 1]]
            hit = hit[first | ~(alone | lone)]
            symbol[hit] = joined[hit]
            stays = np.ones(len(symbol), bool)
            stays[hit + 1] = False
            moved = np.zeros(len(symbol), bool)
            moved[hit] = True
            word, symbol, joined, moved = word[stays], symbol[stays], joined[stays], moved[stays]
            new = moved.copy()
            new[:-1] |= moved[1:]
            new = np.flatnonzero(new)
            after = np.minimum(new + 1, len(symbol) - 1)
            same = (new + 1 < len(symbol)) & (word[after] == word[new])
            joined[new] = np.where(same, self._pairs(symbol[new], symbol[after]), -1)
        word = np.concatenate([x for x, _ in done] or [np.zeros(0, np.int64)])
        symbol = np.concatenate([x for _, x in done] or [np.zeros(0, np.int32)])
        order = np.argsort(word, kind="stable")
        word, symbol = self._bytes(word[order], symbol[order])
        return symbol, np.bincount(word, minlength=len(words))

    def _bytes(self, word: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace letters outside the vocabulary by the pieces of their bytes."""
        unknown = np.flatnonzero(symbol < 0)
        if not len(unknown):
            return word, symbol
        spelled = [[self.byte_id[b] for b in chr(-2 - int(x)).encode()] for x in symbol[unknown]]
        times = np.ones(len(symbol), np.int64)
        times[unknown] = [len(x) for x in spelled]
        symbol = np.repeat(symbol, times)
        symbol[symbol < 0] = [b for x in spelled for b in x]
        return np.repeat(word, times), symbol

    def forget(self) -> None:
        """Start the memory of encoded words afresh; its first two entries stand for begin and end."""
        self.index = defaultdict(int, {(): 0, (0,): 1})
        self.index.default_factory = self.index.__len__
        self.ids = np.array([self.bos, self.eos], np.int32)
        self.start = np.array([0, 1, 2])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts with begin and end, and where each text's ids start."""
        if len(self.index) > REMEMBERED:
            self.forget()
        known = len(self.index)
        words, edge = [], [0]
        for text in texts:
            words.append(0)
            if text:
                words += map(self.index.__getitem__, _WORD.findall(MARK + text.replace(" ", MARK)))
            words.append(1)
            edge.append(len(words))
        if len(self.index) > known:
            ids, lengths = self.encode_words(list(islice(self.index, known, None)))
            self.start = np.concatenate((self.start, self.start[-1] + np.cumsum(lengths)))
            self.ids = np.concatenate((self.ids, ids))
        words = np.array(words, np.int32)
        start = self.start[words]
        size = self.start[words + 1] - start
        total = np.concatenate(([0], np.cumsum(size)))
        place = np.arange(total[-1]) + np.repeat(start - total[:-1], size)
        return self.ids[place], total[edge]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; bytes that form no letter become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return text.decode("utf-8", "replace").removeprefix(" ")


def with_ids_checksum(encoded: DataFrame) -> DataFrame:
    """``encoded`` with ``ids_sha256``, of the ids as little-endian unsigned 32-bit numbers."""
    rest = encoded.drop("ids_sha256")
    out = T.StructType([*rest.schema, T.StructField("ids_sha256", T.StringType())])

    def run(batches: Batches) -> Batches:
        from hashlib import sha256

        for batch in batches:
            ids = batch.column(batch.schema.names.index("ids"))
            data, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [sha256(data[i:j]).hexdigest() for i, j in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.string())],
                                             [*batch.schema.names, "ids_sha256"])

    return rest.mapInArrow(run, out)
