"""Word-piece token counts without building the pieces.

A word is cut greedily: from its start, the longest piece of the vocabulary,
and so on with the rest.  An automaton over the vocabulary's trie finds the
number of pieces in one pass over the letters.  Where the trie has no way on,
a failure link leads to the state of the letters not yet cut, and a count that
was worked out beforehand tells how many pieces were finished on the way.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from equiscan.llm.text import text_chunks, texts

#: Marks the start of a word in the vocabulary.
START = "▁"
#: Distinct words whose counts a worker process keeps before it starts afresh.
REMEMBERED = 200_000

Batches = Iterator[pa.RecordBatch]


def piece_vocabulary(model: str) -> list[str]:
    """The text pieces of a SentencePiece model file."""
    import sentencepiece

    source = sentencepiece.SentencePieceProcessor(model_file=model)
    return [source.id_to_piece(i) for i in range(source.get_piece_size())
            if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i))]


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """``docs`` with ``n_words``, ``n_tokens`` and ``n_unknown``, replacing such columns.

    Words end at ASCII white space.  In ``vocabulary``, a piece that starts a
    word begins with ``START``.  A word that the pieces cannot cover counts as
    one token and one unknown word.  A null text has no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary))
    names = ["n_words", "n_tokens", "n_unknown"]
    rest = docs.drop(*names)
    out = T.StructType([*rest.schema, *(T.StructField(n, T.LongType()) for n in names)])
    return rest.mapInArrow(_counting(lambda: shared.value, names), out)


class LongestMatch:
    """The trie with its failure links, as arrays over its states; state 0 is the root."""

    def __init__(self, vocabulary: Iterable[str]):
        children: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in vocabulary:
            state = 0
            for letter in piece:
                state = children[state].setdefault(letter, len(children))
                if state == len(children):
                    children.append({})
                    whole.append(False)
            whole[state] = state > 0
        fail, popped = [-1] * len(children), [0] * len(children)
        queue = deque([0])
        while queue:  # shorter prefixes first: a link leads to fewer letters
            parent = queue.popleft()
            for letter, state in children[parent].items():
                queue.append(state)
                if whole[state]:
                    fail[state], popped[state] = 0, 1
                    continue
                link, count = fail[parent], popped[parent]
                while link >= 0 and letter not in children[link]:
                    link, count = fail[link], count + popped[link]
                if link >= 0:
                    fail[state], popped[state] = children[link][letter], count
        self.fail, self.popped = np.array(fail, np.int32), np.array(popped, np.int32)
        steps = np.array([(state << 21 | ord(letter), to) for state, own in enumerate(children)
                          for letter, to in own.items()], np.int64).reshape(-1, 2)
        self.step, self.to = steps[np.argsort(steps[:, 0])].T.copy()

    def _next(self, state: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Where a letter leads from each state, or -1."""
        if not len(self.step):
            return np.full(len(state), -1)
        key = state.astype(np.int64) << 21 | letter
        at = np.minimum(np.searchsorted(self.step, key), len(self.step) - 1)
        return np.where(self.step[at] == key, self.to[at], -1)

    def lengths(self, words: list[str]) -> np.ndarray:
        """The number of pieces of each word, or 0 if they cannot cover it."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        begin, count = np.cumsum(size) - size, np.zeros(len(words), np.int64)
        active, state, place = np.arange(len(words)), np.zeros(len(words), np.int64), 0
        while len(active):  # all words move on by one letter together
            ended = size[active] == place
            self._finish(active[ended], state[ended], count)
            active, state = active[~ended], state[~ended]
            letter = letters[begin[active] + place]
            after = self._next(state, letter)
            stuck = np.flatnonzero(after < 0)
            while len(stuck):
                count[active[stuck]] += self.popped[state[stuck]]
                state[stuck] = self.fail[state[stuck]]
                stuck = stuck[state[stuck] >= 0]
                after[stuck] = self._next(state[stuck], letter[stuck])
                stuck = stuck[after[stuck] < 0]
            count[active[after < 0]] = 0
            active, state, place = active[after >= 0], after[after >= 0], place + 1
        return count

    def _finish(self, word: np.ndarray, state: np.ndarray, count: np.ndarray) -> None:
        """Count the pieces in the letters that a word's end leaves uncut."""
        while len(word):
            count[word] += self.popped[state]
            state = np.where(state > 0, self.fail[state], 0)
            count[word[state < 0]] = 0
            word, state = word[state > 0], state[state > 0]


def _counting(automaton: Callable[[], LongestMatch], names: list[str]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        match, index, counts = automaton(), None, None
        for batch in batches:
            for chunk in text_chunks(batch, size=2 << 20):
                if index is None or len(index) > REMEMBERED:
                    index, counts = defaultdict(int), np.zeros(0, np.int64)
                    index.default_factory = index.__len__
                known, words, edge = len(index), [], [0]
                for item in texts(chunk):
                    words += map(index.__getitem__, item.split())
                    edge.append(len(words))
                new = [START + word.decode("utf-8", "replace") for word in islice(index, known, None)]
                counts = np.concatenate((counts, match.lengths(new)))
                found = counts[np.array(words, np.int64)]
                total = [np.diff(np.concatenate(([0], np.cumsum(x)))[edge])
                         for x in (np.ones(len(found), np.int64), np.maximum(found, 1), found == 0)]
                yield pa.RecordBatch.from_arrays(
                    [*chunk.columns, *(pa.array(x.astype(np.int64)) for x in total)],
                    [*chunk.schema.names, *names])

    return run
