"""Language identification that allows for several languages in one text.

Each language is a distribution over hashed letter trigrams. A text is taken as
a mixture of languages: expectation-maximisation estimates the proportions from
the trigrams' likelihoods, and a language stays in the mixture only if it raises
the likelihood by more than a penalty. The language with the largest proportion
is the answer and its proportion the score.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.slices import with_columns

BUCKET_BITS = 16
TRAINING_TEXTS = 2_000  # a language, at about this number
UNKNOWN = "und"
PENALTY = 12.0
STEPS = 12
SLICE = 1 << 20


@lru_cache(1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of a whole text in lower case, and how often each occurs.

    Anything but a letter counts as a space. Long texts are read in slices.
    """
    total = np.zeros(1 << BUCKET_BITS, np.int64) if len(text) > SLICE else None
    padded = f" {text} "
    for at in range(0, max(len(text), 1), SLICE):
        part = padded[at:at + SLICE + 2].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        codes = np.where(letter, codes, np.uint32(32)) * np.uint32(0x9E3779B1)
        grams = (codes[:-2] * np.uint32(25) + codes[1:-1] * np.uint32(5) + codes[2:]) >> np.uint32(32 - BUCKET_BITS)
        grams = grams[letter[1:-1]].astype(np.uint16)
        if total is None:
            return np.unique(grams, return_counts=True)
        total += np.bincount(grams, minlength=len(total))
    places = np.flatnonzero(total)
    return places, total[places]


class LanguageModel:
    """Trigram probabilities by language, with languages in order of their names."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.1
        self.chances = (smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)

    def _mixture(self, chances: np.ndarray, times: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, float]:
        """Proportions of the languages (rows) in a text and its log-likelihood under them."""
        share, total = np.full(len(chances), 1 / len(chances)), times.sum()
        for _ in range(steps):
            share = share * (chances @ (times / (share @ chances))) / total
        return share, float(times @ np.log(share @ chances))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The main language of a text and its proportion; ``und`` and 0 for a text without letters."""
        grams, times = trigrams(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        chances = self.chances[grams].T.astype(np.float64, order="C")
        alone = np.log(chances) @ times
        chosen, best = [int(alone.argmax())], float(alone.max())
        share = np.ones(1)
        order = np.argsort(-self._mixture(chances, times, 2)[0], kind="stable")  # two steps tell which to try first
        for other in order:
            if other in chosen:
                continue
            trial, likelihood = self._mixture(chances[[*chosen, other]], times)
            if likelihood - best <= PENALTY * np.log1p(times.sum()) / 2:
                break
            chosen, share, best = [*chosen, int(other)], trial, likelihood
        main = int(share.argmax())
        return self.languages[chosen[main]], float(share[main])


def train(labelled: DataFrame, most: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from texts with a known ``lang``.

    ``labelled`` has ``key``, ``text`` and ``lang``. Of each language about
    ``most`` texts are used, or all if it has fewer, chosen by a hash of their
    key. The model has a row of 65,536 counts for each language, which is all
    that the driver gathers. Rows without a language or text teach nothing.
    """
    known = labelled.where("lang is not null and text is not null")
    parts = {r["lang"]: most / r["count"] for r in known.groupBy("lang").count().collect()}
    if not parts:
        return LanguageModel([], np.zeros((0, 1 << BUCKET_BITS)))
    part = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])[F.col("lang")]
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < part * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                grams, times = trigrams(text.as_py())
                sums.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))[grams] += times
        for lang, total in sums.items():
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(places), "gram": places, "times": total[places]})

    sums = (chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, times long")
            .groupBy("lang", "gram").agg(F.sum("times").alias("times")).toArrow())
    names = sorted(set(sums["lang"].to_pylist()))
    counts = np.zeros((len(names), 1 << BUCKET_BITS))
    if names:
        counts[np.searchsorted(names, sums["lang"].to_pylist()), sums["gram"].to_numpy()] = sums["times"].to_numpy()
    return LanguageModel(names, counts)


def with_language(docs: DataFrame, model: LanguageModel, lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the main language of each whole ``text`` and its proportion; all rows and columns stay."""
    def work(rows: pa.RecordBatch) -> list[pa.Array]:
        found = [model.predict(t.as_py()) for t in rows.column("text")]
        return [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]

    return with_columns(docs, work, f"`{lang}` string, `{score}` double")
