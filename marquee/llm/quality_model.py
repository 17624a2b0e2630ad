"""Score text quality by how much better a dictionary of good text compresses it than one of bad text.

Two zstandard dictionaries are built from labelled texts.  A text that resembles the
good ones gets smaller with the first, one that resembles the bad ones with the
second.  The difference in size, normalised by the text's length and by the larger size, is
calibrated to a probability by logistic regression on labelled texts that are in neither
dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 110 << 10
LEVEL = 12  # at low levels the compressor overlooks much of a dictionary


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]  # intercept, then one for each column of features()


@lru_cache(maxsize=4)
def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)


def features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Difference of the sizes with both dictionaries over the text's length, over the length's root, and over the larger size."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    rows = []
    for text in texts:
        g, b = len(with_good.compress(text)), len(with_bad.compress(text))
        rows.append(((b - g) / (len(text) + 16), (b - g) / (len(text) + 16) ** 0.5, (b - g) / max(b, g)))
    return np.array(rows, float).reshape(-1, 3)


def probabilities(x: np.ndarray, weights: tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + x @ np.array(weights[1:]), -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Regression weights by Newton's method with a small ridge; both classes weigh the same."""
    middle, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - middle) / scale])
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    w = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        curve = (z * (weight * p * (1 - p))[:, None]).T @ z + np.eye(len(w))
        w += np.linalg.solve(curve, z.T @ (weight * (y - p)) - w)
    return (float(w[0] - (w[1:] * middle / scale).sum()), *(w[1:] / scale).tolist())


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from ``labels`` (id and 1 for good, 0 for bad text), at most ``per_class`` rows of each.

    Half of them fill the dictionaries, each text with an equal share from its middle; the others
    calibrate with whole texts.  Null labels and labels without a document are ignored.  If a
    class has no text, every score is 0.5.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    order = F.xxhash64(F.lit("quality"), "id")
    chosen = [labels.where(F.col("label") == c).orderBy(order, "id").limit(per_class) for c in (0, 1)]
    chosen = chosen[0].union(chosen[1]).withColumn("fills", order % 2 == 0)
    # At most 2 * per_class rows.
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id"))
    fills = rows.where("fills")
    shares = fills.groupBy("label").agg(F.ceil(F.lit(DICTIONARY_BYTES) / F.count("*")).cast("int").alias("share"))
    middle = F.expr("substring(text, greatest(1, 1 + (char_length(text) - share) div 2), share)")
    texts = fills.join(F.broadcast(shares), "label").select("label", middle.alias("text")).orderBy(F.xxhash64("text")).collect()
    good, bad = (b"\n".join(r.text.encode() for r in texts if r.label == c) for c in (1, 0))
    if not good or not bad:
        return QualityModel(good, bad, (0.0,) * 4)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features([t.as_py().encode() for t in batch.column("text")], good, bad)
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, x.T.copy())], names=["label", *"abc"])

    sample = np.array(rows.where("not fills").select("label", "text")
                      .mapInArrow(measure, "label int, a double, b double, c double").orderBy(*"abc", "label").collect(), float)
    if len(sample) == 0 or len(set(sample[:, 0])) < 2:
        return QualityModel(good, bad, (0.0,) * 4)
    return QualityModel(good, bad, _logistic(sample[:, 1:], sample[:, 0]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and ``score``, the probability that the whole text is good.

    A null text is scored as an empty one.  Nothing but the text goes into the score, so repeated rows have the same.
    """
    known = model.good and model.bad

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                texts = [(t.as_py() or "").encode() for t in part.column("text")]
                x = features(texts, model.good, model.bad) if known else np.zeros((len(texts), 3))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(probabilities(x, model.weights))], names=["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
