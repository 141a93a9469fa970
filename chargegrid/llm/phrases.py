"""Phrases whose words stand together more often than their parts would suggest.

Phrases are counted one length after the other. A phrase can only be frequent if
the two phrases that it has without its last and without its first word are, so
longer ones are counted between frequent ones only.

The counts then form sorted streams. In the order of their beginnings, a phrase
meets the shorter phrase that begins it, and in the order of their ends the one
that ends it. Merge joins walk through two such streams in step and hand over
the counts of a phrase's left parts, of its right parts, and of its extensions
by a word, without any hash table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.llm.marks import Marks, marks_of
from chargegrid.llm.staging import staged
from chargegrid.llm.words import word_blocks

UNKNOWN = "und"
BREAK = b"."  # stands between pieces, and is never part of a word
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)
WORD_BITS = 21  # three word numbers fit a long
HELD_WORDS, HELD_PLACES = 1 << 19, 1 << 20  # what a task gathers before it counts; a block of a text comes on top
GROUPS = 64  # in which each language's best are found first
MIX = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """Numbers words in the order in which they come up; 0 is the break between pieces."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _hashes(words: Iterable[bytes], lang: str) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64) ^ np.uint64(xxhash.xxh3_64_intdigest(lang, 1))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of their beginnings and last words."""
    mixed = (left ^ left >> np.uint64(31)) * MIX + right
    return (mixed ^ mixed >> np.uint64(29)) * MIX


class _Counter:
    """Counts the phrases of ``length`` words in one language, of which the parts have ``marks``."""

    def __init__(self, lang: str, length: int, marks: Marks | None):
        self.lang, self.length, self.marks = lang, length, marks
        self.numbers, self.places = _Numbers({BREAK: 0}), [np.zeros(1, np.int64)]

    def add(self, words: list[bytes]) -> None:
        self.places.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))

    def counts(self) -> pa.RecordBatch:
        """The phrases since the last call and how often each occurred; words that may begin another one are kept."""
        at, words, n = np.concatenate(self.places), list(self.numbers), self.length
        self.__init__(self.lang, n, self.marks)
        self.add([words[i] for i in at[len(at) - n + 1:].tolist()])
        starts = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(at > 0, n).all(axis=1)) if len(at) >= n else np.zeros(0, np.int64)
        if n > 1:
            own = _hashes(words, self.lang)[at]
            part = own
            for i in range(1, n - 1):
                part = _joined(part[:-1], own[i:])
            known = self.marks.has(part)
            starts = starts[known[starts] & known[starts + 1]]
        packed, times = np.unique(sum(at[starts + i] << WORD_BITS * i for i in range(n)), return_counts=True)
        shown = [w.decode() for w in words]
        parts = [map(shown.__getitem__, (packed >> WORD_BITS * i & (1 << WORD_BITS) - 1).tolist()) for i in range(n)]
        return pa.RecordBatch.from_pydict({"lang": pa.array([self.lang] * len(packed), pa.string()),
                                           "phrase": pa.array(list(map(" ".join, zip(*parts, strict=True))), pa.string()), "times": times})


def _count(texts: DataFrame, length: int, shorter: Marks | None) -> DataFrame:
    """How often each phrase of ``length`` words occurs in each language, if ``shorter`` marks both of its parts."""
    marks = texts.sparkSession.sparkContext.broadcast(shorter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, _Counter] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for words in word_blocks(text.as_py().encode().translate(LETTERS).replace(BREAK, b" . ")):
                    own = counters.setdefault(lang, None) or _Counter(lang, length, marks.value)
                    counters[lang] = own
                    own.add(words)
                    held += len(words)
                    if held > HELD_PLACES or len(own.numbers) > HELD_WORDS:
                        yield from (c.counts() for c in counters.values())
                        counters, held = {lang: own}, 0
                if lang in counters:
                    counters[lang].add([BREAK])
        yield from (c.counts() for c in counters.values())

    return texts.mapInArrow(run, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def _marks(frequent: DataFrame, folder: str, name: str) -> Marks:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for lang, phrase in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                first, *rest = phrase.encode().split(b" ")
                found = _hashes([first], lang)
                for word in rest:
                    found = _joined(found, _hashes([word], lang))
                out.append(found)
            yield pa.RecordBatch.from_pydict({"hash": np.concatenate([np.zeros(0, np.uint64), *out]).view(np.int64)})

    return marks_of(staged(frequent.select("lang", "phrase").mapInArrow(run, "hash long"), folder, name), "hash")


def _with_parts(longer: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """Hand ``longer`` phrases the counts of all their left and right parts, of which the ``shorter`` ones know the rest."""
    one = longer.withColumns({"head": F.substring_index("phrase", " ", length - 1), "tail": F.substring_index("phrase", " ", 1 - length)})
    heads = shorter.select("lang", F.col("phrase").alias("head"), F.concat("lefts", F.array("times")).alias("lefts"))
    tails = shorter.select("lang", F.col("phrase").alias("tail"), F.concat(F.array("times"), "rights").alias("rights"))
    return one.join(heads.hint("merge"), ["lang", "head"]).join(tails.hint("merge"), ["lang", "tail"])


def _with_extension(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    """Add ``extended``, the count of the most frequent phrase that has one word more in front or behind."""
    for side in ("head", "tail"):
        most = longer.groupBy("lang", F.col(side).alias("phrase")).agg(F.max("times").alias(f"by_{side}"))
        shorter = shorter.join(most.hint("merge"), ["lang", "phrase"], "left")
    return shorter.withColumn("extended", F.greatest("by_head", "by_tail")).drop("by_head", "by_tail")


def _best(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` of each language with their ``rank``.

    Every language is dealt into groups first, whose best are few enough for one task.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(GROUPS)).alias("group")
    first = found.select("*", group).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).where(F.col("rank") <= most)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)


def collocations(docs: DataFrame, folder: str, longest: int = 3, least: int = 10, share: int = 50, most: int = 2000) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words (3 at most) of each ``lang``.

    ``docs`` has ``text`` and ``lang``; a null text is empty and a null language
    is ``und``. A-Z are lower-cased. Texts are split into pieces at ``. , ; : ! ?``
    and line ends, and pieces into words at spaces and tabs. Repeated rows count
    each time. Of phrases that occur ``least`` times or more, the score is a
    millionth part of a * a / (l * r), rounded down, where a is how often the
    phrase occurs, and l and r how often the two parts of its weakest cut do.
    A phrase is left out if ``share`` percent or more of its occurrences are part
    of one longer frequent phrase.

    Returns for each language its first ``most`` phrases by score, a, and phrase:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``. No texts give no rows.
    """
    if not 2 <= longest <= 3:
        raise ValueError("longest must be 2 or 3")
    texts = docs.where("text is not null").select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string").alias("text"))
    words = staged(_count(texts, 1, None), folder, "words")
    totals = staged(words.groupBy("lang").agg(F.sum("times").alias("n")), folder, "totals")
    none = F.array().cast("array<long>")
    streams = [words.where(F.col("times") >= least).withColumns({"lefts": none, "rights": none})]
    for length in range(2, longest + 1):
        marks = _marks(streams[-1], folder, f"marks_{length - 1}")
        counted = staged(_count(texts, length, marks).where(F.col("times") >= least), folder, f"phrases_{length}")
        streams.append(staged(_with_parts(counted, streams[-1], length), folder, f"parts_{length}"))
    last = streams[-1].withColumn("extended", F.lit(None).cast("long"))
    found = last
    for shorter, longer in zip(streams[1:-1], streams[2:], strict=True):
        found = found.unionByName(_with_extension(shorter, longer))
    kept = found.where(F.col("extended").isNull() | (100 * F.col("extended") < share * F.col("times")))
    scored = kept.withColumn("cut", F.array_min(F.transform(F.arrays_zip("lefts", "rights"), _cut))).select("lang", "phrase", F.col("times").alias("a"), "cut.l", "cut.r", "cut.score")
    return _best(scored, most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _cut(parts: Column, place: Column) -> Column:
    """Score of one cut; products have up to 37 digits, which decimals hold exactly."""
    a, left, right = (x.cast("decimal(15,0)") for x in (F.col("times"), parts["lefts"], parts["rights"]))
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)
    return F.struct(score.alias("score"), place.alias("place"), parts["lefts"].alias("l"), parts["rights"].alias("r"))
