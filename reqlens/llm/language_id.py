"""Language identification: first the family, then the language within it."""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Hashed counts of two and three letters in a row; a non-letter counts as the edge of a word.
FEATURES = 4096
#: Rows that a model is fitted on at most (in expectation), shared evenly by the languages.
SAMPLE_ROWS = 4000

#: Families of closely related languages by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def features(text: str | None) -> np.ndarray | None:
    """Unit-length vector of square-rooted letter n-gram counts over the whole text; None without a letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    letters = _letters()[points]
    if not letters.any():
        return None
    edge = np.zeros(len(points) + 2, np.uint32)
    edge[1:-1] = np.where(letters, points, 0)
    pairs = edge[:-1] * np.uint32(0x9E3779B1) + edge[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + edge[2:]
    counts = np.zeros(FEATURES)
    for grams, holds in ((pairs, edge[:-1] | edge[1:]), (triples, edge[1:-1])):
        mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x27D4EB2F)
        counts += np.bincount((mixed >> np.uint32(20))[holds != 0], minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def _linear_svm(x: np.ndarray, positive: np.ndarray, negative: np.ndarray, rounds: int = 300,
                penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine, classes weighted evenly.

    Minimises the squared hinge loss by accelerated gradient steps. Rows in neither class weigh nothing, which
    spares a copy of the others.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = (positive * (0.5 / max(positive.sum(), 1)) + negative * (0.5 / max(negative.sum(), 1))).astype(np.float32)
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for k in range(rounds):
        short = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * y * share
        gradient = penalty * ahead - 2 * np.append(short @ x, short.sum())
        new = ahead - gradient / 4
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


@dataclass
class LanguageModel:
    """A one-versus-rest classifier per family, and one classifier for each pair of languages within one."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a confidence from 0 to 1; ``und`` and 0 for a text without letters."""
        x = features(text) if self.families else None
        if x is None:
            return UNDETERMINED, 0.0
        margins = self.family_weights[:, :-1] @ x + self.family_weights[:, -1]
        best = int(np.argmax(margins))
        score = 1.0 if len(margins) == 1 else _confidence(margins[best] - np.delete(margins, best).max())
        votes = {lang: [0, 0.0] for lang in self.families[best]}
        for (one, other), w in self.pair_weights.items():
            if one in votes:
                margin = float(w[:-1] @ x + w[-1])
                votes[one if margin >= 0 else other][0] += 1
                votes[one][1] += margin
                votes[other][1] -= margin
        lang = max(sorted(votes), key=lambda name: tuple(votes[name]))
        if len(votes) > 1:
            score *= _confidence(2 * votes[lang][1] / (len(votes) - 1))
        return lang, score


def _confidence(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(2 * margin, -30, 30))))


def _family(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), lang)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", order_col: str = "doc_id",
        sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model on about ``sample_rows`` labelled rows of ``docs``, as many of each language.

    Rows are drawn by a hash of ``order_col``, so a run can be repeated; rows without a label are not used.
    Only their feature vectors reach the driver, compressed, as most counts are zero. Without any labelled text,
    the model answers ``und``.
    """
    labelled = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"),
                           F.col(order_col).alias("id")).where("lang IS NOT NULL")
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, FEATURES + 1)))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, sample_rows / len(counts) / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, zstandard.compress(x.astype(np.float16).tobytes()))
                     for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                     if (x := features(text)) is not None]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([f[0] for f in found], pa.string()),
                                              "x": pa.array([f[1] for f in found], pa.binary())})

    drawn = drawn.select("text", "lang").mapInArrow(vectors, "lang string, x binary").toArrow()
    rows = sorted((lang, zstandard.decompress(x)) for lang, x in zip(*(c.to_pylist() for c in drawn.columns)))
    if not rows:
        return LanguageModel([], np.zeros((0, FEATURES + 1)))
    langs = np.array([lang for lang, _ in rows])
    x = np.empty((len(langs), FEATURES), np.float32)
    for i, (_, vector) in enumerate(rows):
        x[i] = np.frombuffer(vector, np.float16)
    del rows
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs.tolist())):
        families.setdefault(_family(lang), []).append(lang)
    model = LanguageModel(list(families.values()),
                          np.array([_linear_svm(x, own := np.isin(langs, members), ~own) for members in families.values()]))
    for members in families.values():
        for i, one in enumerate(members):
            for other in members[i + 1:]:
                model.pair_weights[one, other] = _linear_svm(x, langs == one, langs == other)
    return model


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_name: str = "lang_pred",
            score_name: str = "score") -> DataFrame:
    """``docs`` with two further columns: the predicted language and a confidence from 0 to 1.

    Whole texts are judged, by their text alone. Null texts and texts without a letter get ``und`` and 0.
    Columns of ``docs`` that have the names of the new ones are replaced. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    out = docs.select("*", judged(F.col(text_col).cast("string")).alias("_judged"))
    return out.withColumns({lang_name: F.col("_judged.lang"), score_name: F.col("_judged.score")}).drop("_judged")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from fitting: a quarter of them, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
