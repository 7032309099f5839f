"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams, one to ``LONGEST`` bytes
long, that occur in both.  A bounded sample of labelled rows trains one ridge
regression per language on that kernel.  Nyström landmarks stand for the sample,
so scoring a block of texts is two matrix products.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from equiscan.llm.text import fixed_sample, released, text_chunks, texts

LONGEST = 3
#: N-grams are told apart by this many buckets.
BUCKETS = 1 << 14
UNKNOWN = "und"
#: Texts that are compared with the landmarks at once.
TOGETHER = 128
_MAYBE_LETTERS = re.compile(r"[^\W\d_]+")

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LanguageModel:
    """Landmarks as rows of n-gram presence, and a column of weights for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """One-versus-rest scores of texts given by their n-gram presence; about -1 to 1."""
        return kernel(present, self.landmarks) @ self.weights


def fit_language_model(labelled: DataFrame, sample: int = 3000, landmarks: int = 128,
                       ridge: float = 1e-2) -> LanguageModel:
    """Learn from up to ``sample`` rows of ``labelled`` (``text``, ``lang``).

    Rows without a language or a text are passed over, and equal ones count once.
    """
    chosen = fixed_sample(labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang"), sample)
    packed = chosen.mapInArrow(_packed_presence, "lang string, present binary").collect()
    packed.sort()  # rows may arrive in any order
    if not packed:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros((0, 0), np.float32))
    present = np.stack([np.unpackbits(np.frombuffer(row.present, np.uint8)) for row in packed])
    present = present.astype(np.float32)
    languages = sorted({row.lang for row in packed})
    truth = np.where(np.array([[row.lang == x for x in languages] for row in packed]), 1.0, -1.0)
    picked = np.random.default_rng(7).permutation(len(packed))[:landmarks]
    between = kernel(present[picked], present[picked]).astype(float)
    values, vectors = np.linalg.eigh(between)
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    mapped = kernel(present, present[picked]) @ root
    inner = mapped.T @ mapped + ridge * len(packed) / landmarks * np.eye(len(picked))
    weights = root @ np.linalg.solve(inner, mapped.T @ truth)
    return LanguageModel(languages, present[picked], weights.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of those names.

    ``score`` runs from 0 to 1.  A text that is null or has no letter is
    ``UNKNOWN`` with score 0, as is every text if the model saw no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop("lang_pred", "score")
    out = T.StructType([*rest.schema, T.StructField("lang_pred", T.StringType()),
                        T.StructField("score", T.DoubleType())])
    return rest.mapInArrow(released(_prediction(lambda: shared.value)), out)


def has_letter(text: str) -> bool:
    """Whether any character is a letter; fractions and enclosed numbers are none."""
    return any(any(map(str.isalpha, run[0])) for run in _MAYBE_LETTERS.finditer(text))


def kernel(present: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both texts' n-grams."""
    sizes = np.sqrt(np.outer(np.maximum(present.sum(1), 1), np.maximum(landmarks.sum(1), 1)))
    return present @ landmarks.T / sizes


def presence(items: list[bytes]) -> np.ndarray:
    """A row for each text, with 1 in the bucket of every n-gram that it holds."""
    fold = np.arange(256, dtype=np.uint32)
    fold[:128] = [ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)]
    data = fold[np.frombuffer(b"".join(items), np.uint8)]
    text = np.repeat(np.arange(len(items), dtype=np.int64) * BUCKETS, [len(x) for x in items])
    found = np.zeros(len(items) * BUCKETS, np.uint8)
    gram = np.zeros(len(data), np.uint32)
    for size in range(1, LONGEST + 1):
        gram = gram[:len(data) - size + 1] * np.uint32(256) + data[size - 1:]
        whole = text[:len(gram)] == text[size - 1:]
        bucket = ((gram + np.uint32(size << 24)) * np.uint32(2654435761)) >> np.uint32(18)
        found[(text[:len(gram)] + bucket)[whole]] = 1
        if not len(gram):
            break
    return found.reshape(len(items), BUCKETS)


def _packed_presence(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in text_chunks(batch):
            bits = np.packbits(presence(texts(chunk)), axis=1)
            yield pa.record_batch([chunk.column("lang"), pa.array([x.tobytes() for x in bits], pa.binary())],
                                  ["lang", "present"])


def _prediction(model: Callable[[], LanguageModel]) -> Callable[[Batches], Batches]:
    def predict(batches: Batches) -> Batches:
        fitted = model()
        names = np.array([*fitted.languages, UNKNOWN], object)
        for batch in batches:
            for chunk in text_chunks(batch):
                for start in range(0, chunk.num_rows, TOGETHER):
                    part = chunk.slice(start, TOGETHER)
                    items = texts(part)
                    best, score = np.full(len(items), -1), np.zeros(len(items))
                    if fitted.languages:
                        scores = fitted.scores(presence(items).astype(np.float32))
                        best, score = scores.argmax(1), np.clip((scores.max(1) + 1) / 2, 0, 1)
                        blank = [not has_letter(x.decode("utf-8", "replace")) for x in items]
                        best[blank], score[blank] = -1, 0
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                        [*part.schema.names, "lang_pred", "score"])

    return predict
