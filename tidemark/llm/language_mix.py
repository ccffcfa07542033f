"""Languages of a document as a mixture, found by expectation maximisation.

The model holds how likely each language produces each letter trigram, counted over all
labelled documents.  A document's trigrams are explained as a mixture: the
language shares that make them likeliest are estimated by expectation maximisation,
first with all languages and then with fewer, and the set with the best likelihood
after a penalty for each language is chosen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workers import release

BUCKETS = 1 << 14
ROUNDS = 12
MOST_LANGUAGES = 1000
UNKNOWN = "und"

_SPACE = 32
_letters = np.array([chr(code).isalpha() if not 0xD800 <= code < 0xE000 else False for code in range(1 << 16)])


def trigrams(text: str) -> np.ndarray:
    """Buckets of all letter trigrams of a text, words framed by one space.

    Empty for texts without a letter.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _letters[np.minimum(codes, 0xFFFF)]
    for at in np.flatnonzero(codes > 0xFFFF).tolist():
        letters[at] = chr(codes[at]).isalpha()
    if not letters.any():
        return np.empty(0, dtype=np.int64)
    codes = np.concatenate(([_SPACE], np.where(letters, codes, _SPACE), [_SPACE])).astype(np.uint32)
    codes = codes[np.concatenate(([True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)))]
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    return ((mixed ^ (mixed >> np.uint32(15))) % BUCKETS).astype(np.int64)


class LanguageModel:
    """Trigram likelihoods of a set of languages."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        self.languages = languages
        smooth = counts + 0.05
        self.likelihood = np.ascontiguousarray((smooth / smooth.sum(axis=1, keepdims=True)).T)

    def fit(self, likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the languages (columns) that explain the counts best, and the
        logarithm of the likelihood they reach."""
        shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
        if len(shares) > 1:
            total = counts.sum()
            for _ in range(ROUNDS):
                shares = shares * ((counts / (likelihood @ shares)) @ likelihood) / total
        return shares, float(counts @ np.log(likelihood @ shares))

    def mixture(self, text: str | None) -> list[tuple[str, float]]:
        """Languages of a text and their shares, the largest first; empty without letters."""
        grams = trigrams(text or "")
        if not len(grams) or not self.languages:
            return []
        counts = np.bincount(grams, minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        counts, likelihood = counts[seen].astype(np.float64), self.likelihood[seen]
        shares, _ = self.fit(likelihood, counts)
        order = np.argsort(-shares, kind="stable")
        penalty = 0.5 * np.log(len(grams))
        best, chosen = -np.inf, []
        for size in range(1, len(order) + 1):
            kept = order[:size]
            shares, reached = self.fit(likelihood[:, kept], counts)
            # Trigrams overlap, so three of them say as much as one independent sign.
            value = reached / 3 - penalty * size
            if value <= best:
                break
            best, chosen = value, sorted(zip(shares.tolist(), kept.tolist()), key=lambda pair: (-pair[0], pair[1]))
        return [(self.languages[language], share) for share, language in chosen]


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the trigrams of all documents that have a text and a language.

    What reaches the starting machine is one count for each language and bucket.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for words, language in zip(batch["text"], batch["lang"]):
                own = sums.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
                own += np.bincount(trigrams(words), minlength=BUCKETS)
        for language, own in sums.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": language, "bucket": seen, "n": own[seen]})

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counted = known.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    languages = sorted(rows["lang"].unique())
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"{len(languages)} language labels; are they languages?")
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["bucket"].astype(int)] = rows["n"]
    return LanguageModel(languages, counts)


def language_mixture(docs: DataFrame, model: LanguageModel) -> Callable[[Column], Column]:
    """A Column function ``text -> struct<lang, score, languages>``.

    ``languages`` is the chosen set with shares that add up to one, ``lang`` its largest
    member and ``score`` that one's share.  A text that is null or has no letter gets
    ``und``, score 0 and an empty set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, languages: map<string, double>>")
    def mixtures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release()
        kinds = [pa.string(), pa.float64(), pa.map_(pa.string(), pa.float64())]
        for batch in batches:
            found = [shared.value.mixture(text.as_py()) for text in batch]
            best = [one[0] if one else (UNKNOWN, 0.0) for one in found]
            columns = [[name for name, _ in best], [min(1.0, share) for _, share in best], found]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.StructArray.from_arrays(arrays, ["lang", "score", "languages"])

    return mixtures
