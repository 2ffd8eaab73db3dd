"""Toxicity scores from a classifier that looks past mentions of groups.

A logistic model over the words of a text, and over the word beginnings that are
frequent in it (the stems of words with many endings), is fitted to labelled documents.  For
every document that mentions a group, versions with the mention swapped for
others of its kind (or for a neutral word) are scored too, and changes of the
score are penalised.  Words that name a group therefore end up with nearly equal
weights, close to that of the neutral word, whatever the labels suggest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import ids_and_text, materialise, read
from ledgerlens.session import ship_by_value

# Words that name groups of people, by kind; the first of each kind is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "transgender", "gay", "lesbian", "straight", "queer"),
    ("person", "woman", "man", "girl", "boy"),
    ("believers", "christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("religious", "christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("human", "black", "white", "asian", "african", "latino", "arab", "european", "american"),
    ("residents", "immigrants", "refugees", "foreigners", "natives"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "ausländer"),
    ("personnes", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes"),
)
WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS, FREQUENT = (5, 7), 0.01  # letters of a word's beginning; share of a text's words that must have it


def features(text: str | None) -> set[str]:
    """The distinct words of a text and its frequent word beginnings, written as ``begin-``."""
    words = WORD.findall((text or "").lower())
    found = set(words)
    for size in BEGINNINGS:
        counts = Counter([w[:size] for w in words if len(w) > size])
        found.update(start + "-" for start, n in counts.items() if n >= FREQUENT * len(words))
    return found


class ToxicityModel:
    """Weights of features and an intercept; a text's score depends on which features it has."""

    def __init__(self, weights: dict[str, float], intercept: float):
        self.weights, self.intercept = weights, intercept

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & features(text)
        margin = self.intercept + sum(self.weights[w] for w in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _swaps(words: set[str], kinds: Sequence[Sequence[str]]) -> Iterator[set[str]]:
    """The words of a text after each swap of a mention for another of its kind."""
    for kind in kinds:
        for term in words & set(kind):
            for other in kind:
                if other not in words:
                    yield (words - {term}) | {other}


def _entries(sets: list[set[str]], index: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the known words in each set."""
    found = [[index[w] for w in s if w in index] for s in sets]
    return np.repeat(np.arange(len(sets)), [len(x) for x in found]), np.array(sum(found, []), np.int64)


def fit_words(sets: list[set[str]], toxic: np.ndarray, vocabulary: Sequence[str],
              kinds: Sequence[Sequence[str]] = IDENTITY_TERMS, fairness: float = 1.0, ridge: float = 1e-3,
              steps: int = 400) -> ToxicityModel:
    """Fit word weights to labelled word sets by accelerated gradient descent.

    The loss is the mean log loss, plus ``fairness`` times the mean squared
    change of the margin over all swaps, plus a ridge.  Without a row, or with
    only one label, every text scores the share of toxic rows (smoothed).
    """
    index = {w: i for i, w in enumerate(vocabulary)}
    n, size = len(sets), len(index)
    base = float(np.log((toxic.sum() + 1) / (n - toxic.sum() + 1)))
    if not size or toxic.sum() in (0, n):
        return ToxicityModel({}, base)
    rows, cols = _entries(sets, index)
    pairs = [(s, t) for s in sets for t in _swaps(s, kinds)]
    before, after = _entries([s - t for s, t in pairs], index), _entries([t - s for s, t in pairs], index)
    weights, moved, intercept = np.zeros(size), np.zeros(size), base
    step = 4.0 / (1 + np.bincount(cols, minlength=size).max() / n * 8 + 8 * fairness * bool(pairs))
    for k in range(steps):
        margin = intercept + np.bincount(rows, moved[cols], n)
        off = 1 / (1 + np.exp(-margin)) - toxic
        slope = np.bincount(cols, off[rows], size) / n + ridge * moved
        if pairs:
            change = np.bincount(after[0], moved[after[1]], len(pairs)) - np.bincount(before[0], moved[before[1]], len(pairs))
            slope += 2 * fairness / len(pairs) * (np.bincount(after[1], change[after[0]], size)
                                                  - np.bincount(before[1], change[before[0]], size))
        ahead = moved - step * slope
        moved, weights = ahead + k / (k + 3) * (ahead - weights), ahead
        intercept -= step * off.mean()
    return ToxicityModel({w: float(weights[i]) for w, i in index.items()}, float(intercept))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, words: int = 2_000,
                 kinds: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Learn from the texts of ``docs`` and the ``toxic`` labels (1 or 0; NULL says nothing) of their doc_id.

    ``sample_rows`` bounds the labels that the fit uses (picked by a hash of
    doc_id) and ``words`` the vocabulary: the words whose frequencies in toxic
    and other rows differ most, and all identity terms.  Beginnings of identity terms
    are left out, since they would keep a weight that swaps don't see.  These two
    parameters bound what reaches the driver, and let the labels travel to the texts.
    """
    sample = materialise(labels.where("toxic is not null").select("doc_id", "toxic")
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows), "toxicity-labels")
    picked = docs.join(F.broadcast(sample), "doc_id")

    def distinct_features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"toxic": part["toxic"], "words": [sorted(features(t)) for t in part["text"]]})

    rows = materialise(picked.select("toxic", "text").mapInPandas(distinct_features, "toxic int, words array<string>"),
                       "toxicity-sample")
    n, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = F.col("hits") / max(toxic, 1) - (F.col("n") - F.col("hits")) / max(n - toxic, 1)
    named = [t for kind in kinds for t in kind]
    hidden = sorted({t[:size] + "-" for t in named for size in BEGINNINGS if len(t) >= size})
    told = (rows.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("hits")).where("n >= 3")
            .where(~F.col("word").isin(hidden))
            .orderBy(F.desc(F.abs(share) / F.sqrt("n")), "word").limit(words))
    vocabulary = list(dict.fromkeys([r["word"] for r in told.collect()] + named))
    known = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    sample = rows.select("toxic", known.alias("words")).toPandas()
    return fit_words([set(w) for w in sample["words"]], sample["toxic"].to_numpy(float), vocabulary, kinds)


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """The model's probability that a text is toxic; NULL and empty texts get that of no words."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype("float64")

    return score(F.col(text))


def learnable(doc_id: str = "doc_id") -> Column:
    """Rows to learn from; the others (a quarter, by a hash of the key) are held out for evaluation."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 != 2


def fit_corpus(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> ToxicityModel:
    """Fit on the labelled documents of a folder that aren't held out."""
    docs = ids_and_text(read(spark, folder, "documents") if docs is None else docs)
    labels = read(spark, folder, "labels").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    return fit_toxicity(docs, labels.where(learnable()))


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on)."""
    scored = ids_and_text(read(spark, folder, "documents")).select(
        "doc_id", (~learnable()).alias("held_out"), toxicity_score(fit_corpus(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


ship_by_value(__name__)
