"""Language identification with error-correcting output codes.

Each language gets a codeword of +1 and -1. One binary classifier per codeword position
decides from byte trigrams on which side a text lies, and the language whose codeword
costs least under the classifiers' answers wins. A wrong classifier or two is outvoted
by the others, and two languages that cost nearly the same mark a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
UNDETERMINED = "und"
# Up to this many languages every possible split of the languages gets a classifier.
EXHAUSTIVE_LANGUAGES = 6
# A text is worked on in pieces of this many bytes, so that its length doesn't set the memory.
PIECE_BYTES = 1 << 20
PREDICTION = "lang string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """languages[i] has the codeword codes[i]; weights[f, b] is trigram f's vote on bit b."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Hashed byte trigrams of the lower-cased text with a space at either end, in pieces."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)
    for start in range(0, len(data) - 2, PIECE_BYTES):
        b = data[start:start + PIECE_BYTES + 2].astype(np.uint32)
        packed = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        yield (packed * np.uint32(2654435761)) >> np.uint32(18)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per language; each column splits the languages in two.

    Few languages get every split there is. More get random splits, ten for each
    doubling of their number, which keeps codewords far apart.
    """
    if n <= EXHAUSTIVE_LANGUAGES:
        columns = [(1, *rest) for rest in product((1, -1), repeat=max(n - 1, 0)) if -1 in rest]
        return np.array(columns, dtype=np.int8).reshape(len(columns), n).T
    rng = np.random.default_rng(seed)
    columns = rng.choice(np.array([-1, 1], dtype=np.int8), size=(n, 10 * int(np.ceil(np.log2(n)))))
    return columns[:, np.abs(columns.sum(axis=0)) < n]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1)):
            total = counts.setdefault(lang.as_py(), np.zeros(FEATURES, dtype=np.int64))
            for codes in trigrams(text.as_py()):
                total += np.bincount(codes, minlength=FEATURES)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])],
            ["lang", "feature", "n"])


def _bit_votes(text: str, weights: np.ndarray) -> np.ndarray:
    """Mean vote of the text's trigrams for each codeword position."""
    total, n = np.zeros(weights.shape[1]), 0
    for codes in trigrams(text):
        total += weights[codes].sum(axis=0, dtype=np.float64)
        n += len(codes)
    return total / max(n, 1)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the classifiers on every row that has both a text and a language.

    Two passes: trigram counts per language give the classifiers, then each classifier's
    error on the same rows gives its say in decoding. Only counts reach the driver: at most
    languages x 16,384 of them. Rows with a null text or language are left out, and so is
    a language that only has empty texts; an empty table gives a model without languages, which calls every text undetermined.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counted = (rows.mapInArrow(_count_trigrams, "lang string, feature int, n long")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    codes = codewords(len(languages))
    counts = np.zeros((len(languages), FEATURES))
    counts[counted["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=int),
           counted["feature"].to_numpy(dtype=int)] = counted["n"].to_numpy(dtype=float)
    rates = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    sides = [[rates[codes[:, b] == side].mean(axis=0) for side in (1, -1)] for b in range(codes.shape[1])]
    weights = np.array([np.log(a / b) for a, b in sides], dtype=np.float32).reshape(-1, FEATURES).T.copy()
    row_of = {x: i for i, x in enumerate(languages)}

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrong, n = np.zeros(codes.shape[1]), 0
        for batch in batches:
            for value, label in zip(batch.column(0), batch.column(1)):
                if label.as_py() not in row_of:
                    continue  # all texts of this language are too short for a trigram
                wrong += _bit_votes(value.as_py(), weights) * codes[row_of[label.as_py()]] <= 0
                n += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(wrong)), pa.int32()), pa.array(wrong), pa.array([n] * len(wrong), pa.int64())],
            ["bit", "wrong", "n"])

    reliability = np.ones(codes.shape[1])
    if codes.size:
        seen = (rows.mapInArrow(errors, "bit int, wrong double, n long")
                .groupBy("bit").agg(F.sum("wrong").alias("wrong"), F.sum("n").alias("n")).toPandas())
        share = (seen["wrong"].to_numpy() + 0.5) / (seen["n"].to_numpy() + 1)
        reliability[seen["bit"].to_numpy(dtype=int)] = np.maximum(1 - 2 * share, 0.01)
    return LanguageModel(languages, codes, weights, reliability)


def decode(votes: np.ndarray, model: LanguageModel) -> tuple[int, float, float]:
    """Index of the cheapest codeword, its score and the runner-up's.

    A bit costs log(1 + exp(-agreement)), weighted by its classifier's reliability.
    Scores are the codewords' shares of exp(-cost) and add up to 1; ties go to the
    language that sorts first.
    """
    agreement = model.codes * votes * 10
    cost = (np.logaddexp(0, -agreement) * model.reliability).sum(axis=1)
    share = np.exp(cost.min() - cost)
    share /= share.sum()
    best = int(np.argmin(cost))
    return best, float(share[best]), float(np.max(np.delete(share, best), initial=0.0))


def predicted(text: Column, model: LanguageModel, margin: float = 0.1) -> Column:
    """Struct (lang, score, ambiguous) of each whole text.

    A null text, or one without a letter, is 'und' with score 0. A text whose two best
    languages score within ``margin`` of each other is ambiguous and keeps the better one.
    """
    shared = model

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            value = value.as_py()
            if value is None or not shared.languages:
                rows.append((UNDETERMINED, 0.0, False))
                continue
            best, score, second = decode(_bit_votes(value, shared.weights), shared)
            rows.append((shared.languages[best], score, score - second < margin))
        langs, scores, unsure = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(unsure, pa.bool_())],
            ["lang", "score", "ambiguous"])

    return predict(F.when(text.rlike(r"\p{L}"), text))
