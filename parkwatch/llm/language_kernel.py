"""Language identification with a string kernel.

Two texts are as similar as the sets of character 1- to 3-grams in them: the
kernel is the number of common n-grams over the root of the set sizes' product.
Nyström landmarks (a few training texts) turn it into plain features, and a
one-versus-rest kernel ridge regression learns a weight per landmark and
language.  Scoring is two matrix products per batch.

N-grams are hashed to ``DIMS`` cells.  Long texts are scored in windows whose
scores are averaged, so a text's length does not change its similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.common import bounded_sample, prepare

DIMS = 1 << 13
WINDOW = 2048
WINDOWS_AT_ONCE = 256
UNKNOWN = "und"
TRAINING_ROWS = 3000   # labelled rows that a model is fitted on, at most
LANDMARKS = 128


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # n-gram cells x landmarks, columns of unit length
    weights: np.ndarray    # landmarks x languages


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def presence(windows: list[np.ndarray]) -> np.ndarray:
    """Unit-length rows that mark the n-gram cells of each window of code points."""
    marks = np.zeros((len(windows), DIMS), np.float32)
    flat = np.concatenate(windows)
    row = np.repeat(np.arange(len(windows)) * DIMS, [len(w) for w in windows])
    gram = np.zeros(len(flat), np.uint32)
    cells = marks.reshape(-1)
    for n in range(1, 4):
        gram = gram[:len(flat) - n + 1] * np.uint32(0x9E3779B1) + flat[n - 1:]
        within = row[:len(gram)] == row[n - 1:]
        cell = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(19)
        cells[(row[:len(gram)] + cell)[within]] = 1
        gram = gram[:max(len(flat) - n, 0)]
    return marks / np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))


def _windows(text: str) -> list[np.ndarray]:
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    parts = max(1, round(len(points) / WINDOW))
    return np.array_split(points, parts)


def fit(texts: list[str], languages: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-2) -> LanguageModel:
    """Ridge regression over Nyström features; landmarks are dealt out evenly over the languages."""
    known = sorted(set(languages))
    if not known:
        return LanguageModel([], np.zeros((DIMS, 0), np.float32), np.zeros((0, 0), np.float32))
    rows = presence([_windows(t)[0] for t in texts])
    turn = pd.Series(languages).groupby(languages).cumcount()
    chosen = np.argsort(turn.to_numpy(), kind="stable")[:landmarks]
    columns = rows[chosen].T.copy()
    kernel = rows @ columns
    values, vectors = np.linalg.eigh(kernel[chosen].astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = kernel @ root
    wanted = np.where(np.array(languages)[:, None] == np.array(known), 1.0, -1.0)
    inner = features.T @ features + ridge * len(texts) * np.eye(features.shape[1]) / features.shape[1]
    weights = root @ np.linalg.solve(inner, features.T @ wanted)
    return LanguageModel(known, columns, weights.astype(np.float32))


def predict(model: LanguageModel, texts: list[str | None]) -> pd.DataFrame:
    """lang_pred and score (0 to 1) of each text; texts without a letter are ``und`` with score 0."""
    sums = np.zeros((len(texts), len(model.languages)))
    spoken = [i for i, t in enumerate(texts) if model.languages and t and has_letter(t)]
    counts = np.ones((len(texts), 1))
    owners, windows = [], []

    def score() -> None:
        if windows:
            np.add.at(sums, owners, presence(windows) @ model.landmarks @ model.weights)
            owners.clear(), windows.clear()

    for i in spoken:
        parts = _windows(texts[i])
        counts[i] = len(parts)
        for part in parts:
            owners.append(i)
            windows.append(part)
            if len(windows) == WINDOWS_AT_ONCE:
                score()
    score()
    out = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))})
    if spoken:
        mean = (sums / counts)[spoken]
        out.loc[spoken, "lang_pred"] = np.array(model.languages, object)[mean.argmax(axis=1)]
        out.loc[spoken, "score"] = np.clip((mean.max(axis=1) + 1) / 2, 0, 1)
    return out


def train(labelled: DataFrame, key: str, text: str, lang: str, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on at most ``rows`` labelled rows, one window at a hashed position from each text.

    Each language gives equally many rows, as far as it has them, so rare ones are
    learned from tables of any size.
    """
    length = F.length(text)
    start = F.pmod(F.xxhash64(F.col(key)), F.greatest(F.lit(1), length - WINDOW)) + 1
    sample = (bounded_sample(labelled.where(F.col(lang).isNotNull()), key, rows, among=lang)
              .where(F.col(text).rlike(r"\p{L}"))
              .select(F.col(key), F.substring(F.col(text), start.cast("int"), F.lit(WINDOW)).alias("part"),
                      F.col(lang).alias("lang")).orderBy(key, "part").toPandas())
    return fit(list(sample["part"]), list(sample["lang"]))


def identified(model: LanguageModel, text: Column) -> Column:
    """Struct of lang_pred and score of a text column; null texts are ``und``."""
    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return predict(model, list(texts))

    return identify(text)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, lang_pred and score of every row; other columns are not carried, so their names cannot clash."""
    prepare(docs.sparkSession)
    return (docs.select(F.col(key), identified(model, F.col(text)).alias("found"))
            .select(key, "found.lang_pred", "found.score"))
