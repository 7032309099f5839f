"""Text quality from how well good and bad examples help to compress a text.

Two zstandard dictionaries are built from labelled texts, one of each label.  A
text that compresses better with the dictionary of good texts resembles them.
The difference of the two compressed sizes for each byte of text is calibrated
into the probability of the good label, on labelled rows that built no
dictionary.  The calibration also takes how small both sizes are, since a text
that repeats itself compresses well with any dictionary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscan.llm.text import fixed_sample, text_chunks, texts

#: Texts are compressed in blocks, so that a dictionary helps all through a long text.
BLOCK = 2048
LEVEL = 3

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries, and the calibration's weights of lean, density and a constant."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)


def fit_quality_model(labelled: DataFrame, sample: int = 4000,
                      dictionary_bytes: int = 1 << 16) -> QualityModel:
    """Learn from ``labelled`` (``text``, ``quality`` 0 or 1).

    At most ``sample`` rows of each label build the dictionaries, which take up
    to ``dictionary_bytes`` each, and at most twice as many calibrate the score.
    Rows without a text or label are passed over, and equal ones count once.
    """
    known = (labelled.where("length(text) > 0 AND quality IN (0, 1)")
             .select("text", F.col("quality").cast("int").alias("quality")))
    first = known.where("crc32(text) % 2 = 0")
    books = []
    for label in (1, 0):
        rows = fixed_sample(first.where(F.col("quality") == label), sample)
        blocks = rows.mapInArrow(_example_blocks, "block binary").collect()
        books.append(_dictionary([bytes(row.block) for row in blocks], dictionary_bytes))
    model = QualityModel(*books)
    rest = fixed_sample(known.where("crc32(text) % 2 != 0"), 2 * sample)
    points = _with_sizes(rest, model).select("_lean", "_density", "quality").collect()
    return QualityModel(*books, _calibrate(np.array(points, float).reshape(-1, 3)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of the good label.

    A null or empty text leans to neither side.  A column of ``docs`` named
    ``score`` is replaced.
    """
    lean, density, constant = map(F.lit, model.weights)
    score = 1 / (1 + F.exp(-(lean * F.col("_lean") + density * F.col("_density") + constant)))
    rest = docs.drop("score")
    return _with_sizes(rest, model).select(*rest.columns, score.alias("score"))


def _with_sizes(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``_lean``, by how much the good dictionary does better, and ``_density``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.good, model.bad))
    out = T.StructType([*docs.schema, T.StructField("_lean", T.DoubleType()),
                        T.StructField("_density", T.DoubleType())])
    return docs.mapInArrow(_sizes(lambda: shared.value), out)


def _example_blocks(batches: Batches) -> Batches:
    """Up to four blocks of each text, spread over its whole length."""
    for batch in batches:
        for item in texts(batch):
            starts = np.unique(np.linspace(0, max(0, len(item) - BLOCK), 4).astype(int))
            yield pa.record_batch([pa.array([item[i:i + BLOCK] for i in starts], pa.binary())], ["block"])


def _dictionary(blocks: list[bytes], size: int) -> bytes:
    """Pieces of the blocks, as many as fit, chosen by checksum in whatever order they come."""
    if not blocks:
        return b""
    blocks = sorted(blocks, key=lambda block: (crc32(block), block))
    share = max(256, size // len(blocks))
    return b"".join(block[:share] for block in blocks[:size // share])


def _sizes(books: Callable[[], tuple[bytes, bytes]]) -> Callable[[Batches], Batches]:
    def sizes(batches: Batches) -> Batches:
        import zstandard

        compress = []
        for book in books():
            data = zstandard.ZstdCompressionDict(book, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            compress.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_checksum=False,
                                                     write_content_size=False).compress)
        for batch in batches:
            for chunk in text_chunks(batch):
                found = []
                for item in texts(chunk):
                    good, bad = (sum(len(f(item[i:i + BLOCK])) for i in range(0, len(item), BLOCK))
                                 for f in compress)
                    found.append(((bad - good) / len(item), np.log((bad + good) / len(item))) if item else (0, 0))
                columns = [pa.array(column, pa.float64()) for column in np.array(found, float).T.copy()]
                yield pa.RecordBatch.from_arrays([*chunk.columns, *columns],
                                                 [*chunk.schema.names, "_lean", "_density"])

    return sizes


def _calibrate(points: np.ndarray) -> tuple[float, float, float]:
    """Weights of a logistic regression of the label, the last column, on the two others."""
    if not len(points):
        return 0.0, 0.0, 0.0
    values, label = points[:, :2], points[:, 2]
    middle, scale = values.mean(0), values.std(0) + 1e-9
    inputs = np.column_stack(((values - middle) / scale, np.ones(len(values))))
    weights = np.zeros(3)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (label - chance) - 0.1 * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(3)
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    own = weights[:2] / scale
    return float(own[0]), float(own[1]), float(weights[2] - own @ middle)
