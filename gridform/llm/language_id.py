"""Language identification by nearest centroid.

A text is a vector of hashed byte trigrams, weighted by TF-IDF and normalised.
Each language has several centroids, clustered from labelled texts, since one
language covers unlike kinds of text.  A text gets the language of the centroid
with the highest cosine, and is rejected where even that one is farther than
nearly all labelled texts of the language are from the others.

Cosines grow with the number of different trigrams in a text.  ``closeness`` takes
that growth out, so that short and long texts are held against one bound.

The model is fitted on at most ``SAMPLE`` labelled texts a language, those with
the lowest hash of their id.  Every text is classified whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.llm.byte_text import text_bytes
from gridform.llm.tables import attachable, stored

SAMPLE = 400
CENTROIDS = 3
CELLS = 4096
HALFWAY = 400
"""Trigrams at which a text's squared cosine is half that of an endless one."""
OUTLIERS = 0.005
"""Share of the labelled texts that lie beyond the bound."""
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")

# Capital letters become small ones; digits and ASCII marks become spaces.
PLAIN = np.arange(256, dtype=np.uint32)
PLAIN[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Square roots of the hashed trigram counts, one row per text."""
    data, offsets = text_bytes(texts)
    plain = PLAIN[data]
    mixed = (plain[:-2] * 0x9E3779B1 + plain[1:-1] * 0x85EBCA6B + plain[2:] * 0xC2B2AE35) if len(plain) > 2 else plain[:0]
    cells = (mixed.astype(np.uint32) >> 20).astype(np.int64)
    rows = [np.bincount(cells[a : max(a, b - 2)], minlength=CELLS) for a, b in zip(offsets[:-1], offsets[1:])]
    return np.sqrt(np.array(rows, dtype=np.float32).reshape(len(texts), CELLS))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int = CENTROIDS, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started at far points."""
    centers = vectors[:1]
    while len(centers) < min(k, len(vectors)):
        centers = np.vstack([centers, vectors[(vectors @ centers.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centers.T).argmax(axis=1)
        centers = _unit(np.array([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centers[i]
                                  for i in range(len(centers))]))
    return centers


def closeness(cosines: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The cosines that texts with these vectors would have if they were endless."""
    found = np.maximum((vectors > 0).sum(axis=1), 1)
    return cosines * np.sqrt(1 + HALFWAY / found)


def cosines_to_others(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Each clustered vector's highest cosine with a centroid that it has no part in."""
    cosines, each = vectors @ centers.T, np.arange(len(vectors))
    nearest = cosines.argmax(axis=1)
    sums = np.array([vectors[nearest == i].sum(axis=0) for i in range(len(centers))])
    cosines[each, nearest] = (_unit(sums[nearest] - vectors) * vectors).sum(axis=1)
    return cosines.max(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    """The language of each centroid."""
    centroids: np.ndarray
    idf: np.ndarray
    farthest: np.ndarray
    """Lowest closeness that each centroid accepts."""

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and rejection of each text."""
        letters = np.array([text is not None and LETTER.search(text) is not None for text in texts.to_pylist()], bool)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        vectors = _unit(trigram_counts(texts) * self.idf)
        cosines = vectors @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.where(letters, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(float)
        names = [self.languages[i] if ok else UNDETERMINED for i, ok in zip(best, letters)]
        return names, score, ~letters | (closeness(score, vectors) < self.farthest[best])


def training_fold(doc_id: Column) -> Column:
    """False for the held-out quarter of documents, null without an id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on labelled texts of the training fold, at most ``sample`` a language."""
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").filter(training_fold(F.col("doc_id")))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(first)).filter(F.col("place") <= sample)
    ids = attachable(stored(ids.select("doc_id").distinct(), "language-sample"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in trigram_counts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "vector"])

    texts = labelled.join(ids, "doc_id", "left_semi").select("lang", "text")
    chosen = stored(texts.mapInArrow(vectors, "lang string, vector binary"), "language-vectors")

    def found_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(CELLS), 0
        for batch in batches:
            rows = np.array([np.frombuffer(v.as_py(), np.float32) > 0 for v in batch.column(0)])
            total, texts = total + rows.sum(axis=0), texts + len(rows)
        yield pa.RecordBatch.from_arrays([pa.array([texts]), pa.array([total.tobytes()])], ["n", "found"])

    counts = chosen.select("vector").coalesce(8).mapInArrow(found_in, "n long, found binary").collect()
    found = sum((np.frombuffer(row.found) for row in counts), np.zeros(CELLS))
    idf = np.log((1 + sum(row.n for row in counts)) / (1 + found)).astype(np.float32) + 1

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        units = _unit(np.array([np.frombuffer(v, np.float32) for v in sorted(rows.vector)]) * idf)
        centers = cluster(units)
        bound = np.quantile(closeness(cosines_to_others(units, centers), units), OUTLIERS)
        return pd.DataFrame({"lang": rows.lang.iloc[0], "center": [c.astype(np.float32).tobytes() for c in centers],
                             "farthest": float(bound) - 1e-4})

    fitted = chosen.groupBy("lang").applyInPandas(centroids, "lang string, center binary, farthest double").collect()
    fitted.sort(key=lambda row: (row.lang, row.center))
    return LanguageModel([row.lang for row in fitted], np.array([np.frombuffer(row.center, np.float32) for row in fitted]),
                         idf, np.array([row.farthest for row in fitted]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the cosine) and ``rejected``.

    A text that is null or has no letter is ``und``, with score 0, and rejected.
    The prediction sees the text only.  Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    named = docs.select(F.struct(*docs.columns).alias("row"), "text")
    schema = named.select("row").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "rejected": F.lit(True)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                names, score, rejected = model.predict(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                    ["row", "lang_pred", "score", "rejected"])

    return named.mapInArrow(predict, schema).select(
        *[F.col("row")[name].alias(name) for name in docs.columns], "lang_pred", "score", "rejected")
