"""Remove words that repeat an earlier passage of the corpus.

A passage repeats if a window of so many consecutive words does. Windows are
found by doubling. The first length is half of the window or less. Of these
short windows each text names only some, chosen by their hashes alone, so that
equal long windows always hold the same short ones. Those that occur once go.
Around the others, and nowhere else, windows of twice the length are compared,
and so on until the full length is reached or none is left. Most text leaves
after the first step, in which it is a few numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.slices import slices, with_columns
from chargegrid.llm.staging import free_name, staged
from chargegrid.llm.words import word_blocks

SHORTEST = 8  # words of the first length, at least
HELD_WINDOWS = 1 << 20  # compared with each other within a task
MIX = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)


def _words(text: str | None, wide: bool) -> np.ndarray:
    """Hashes of a text's words as one row of 64-bit numbers, or as two for 128 bits."""
    digest = xxhash.xxh3_128_digest if wide else xxhash.xxh3_64_digest
    digests = chain.from_iterable(map(digest, words) for words in word_blocks((text or "").encode()))
    return np.ascontiguousarray(np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 1 + wide).T)


def _beside(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of windows from those of their two parts."""
    mixed = left[:, :right.shape[1]] * MIX[:len(left)]
    mixed += right[:, :left.shape[1]]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX[:len(left)]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hashes of the ``length`` words from every word on, put together from those of half the length."""
    if length == 1:
        return words
    half = window_hashes(words, length // 2)
    whole = _beside(half, half[:, length // 2:])
    return _beside(whole, words[:, length - 1:]) if length % 2 else whole


def _lowest(values: np.ndarray, within: int) -> np.ndarray:
    """The smallest of every ``within`` neighbours."""
    size = 1
    while size < within:
        step = min(size, within - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def named_windows(hashes: np.ndarray, within: int) -> np.ndarray:
    """Places whose hash is the smallest of some ``within`` neighbours."""
    if len(hashes) < within:
        return np.zeros(0, np.int64)
    edge = np.full(within - 1, ~np.uint64(0))
    runs = np.concatenate([edge, ~_lowest(hashes, within), edge])  # runs that hold a place, by their complement
    return np.flatnonzero(_lowest(runs, within) == ~hashes)


def _around(places: pa.ListScalar, length: int, longer: int, words: int) -> np.ndarray:
    """Starts of the windows of ``longer`` words that hold one of the windows of ``length`` at ``places``."""
    places = places.values.to_numpy().astype(np.int64)
    edges = np.zeros(words + 2, np.int64)
    np.add.at(edges, np.clip(places + length - longer, 0, words), 1)
    np.add.at(edges, np.clip(places + 1, 0, words), -1)
    return np.flatnonzero(np.cumsum(edges)[:max(0, words - longer + 1)])


def lengths(window: int) -> list[int]:
    """The lengths to compare, each twice the one before."""
    out = [window]
    while out[0] % 2 == 0 and out[0] // 2 >= SHORTEST:
        out.insert(0, out[0] // 2)
    return out


def _short(texts: DataFrame, length: int, within: int, known: int = 0) -> DataFrame:
    """Windows of ``length`` words by a 64-bit hash: ``hash``, ``id``, ``at``, a hash of the whole ``text``, and whether it holds them ``twice``.

    These are the windows that texts name among ``within`` neighbours, or those
    around the ``places`` of windows of ``known`` words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = []
            for key, text, *places in zip(rows.column(0).to_pylist(), *rows.columns[1:], strict=True):
                words = _words(text.as_py(), False)
                hashes = window_hashes(words, length)[0]
                at = _around(places[0], known, length, words.shape[1]) if known else named_windows(hashes, within)
                hashes = hashes[at]
                _, own, times = np.unique(hashes, return_inverse=True, return_counts=True)
                whole = np.uint64(xxhash.xxh3_64_intdigest(text.as_py() or ""))
                found.append((hashes.view(np.int64), np.full(len(at), key), at.astype(np.int32), np.full(len(at), whole).view(np.int64), times[own] > 1))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["hash", "id", "at", "text", "twice"])

    return texts.mapInArrow(run, "hash long, id long, at int, text long, twice boolean")


def _repeated(windows: DataFrame, folder: str, length: int) -> DataFrame:
    """Per id, the ``places`` of windows that occur in different texts, or twice in one."""
    seen = windows.groupBy("hash").agg(F.min("text").alias("one"), F.max("text").alias("other"), F.bool_or("twice").alias("twice"))
    often = staged(seen.where("one <> other or twice").select("hash"), folder, f"often_{length}")
    return windows.select("hash", "id", "at").join(often.hint("merge"), "hash", "left_semi").groupBy("id").agg(F.collect_list("at").alias("places"))


def _long(texts: DataFrame, length: int, window: int) -> DataFrame:
    """Windows of full length around the ``places`` of shorter ones: ``high``, ``low``, ``id``, ``at`` and ``settled``.

    A window is settled if the same batch of texts holds an equal one with a
    smaller id or place. Of a very common window hardly a row a batch stays open.
    """
    def settle(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        high, low = np.concatenate([np.zeros((2, 0), np.uint64), *(h for _, _, h in found)], axis=1).view(np.int64)
        ids = np.repeat(np.array([i for i, _, _ in found], np.int64), [len(at) for _, at, _ in found])
        places = np.concatenate([np.zeros(0, np.int64), *(at for _, at, _ in found)])
        order = np.lexsort((places, ids, low, high))
        high, low, ids, places = high[order], low[order], ids[order], places[order]
        first = _firsts(high, low)
        settled = (ids != ids[first]) | (places != places[first])
        return pa.RecordBatch.from_arrays([pa.array(high), pa.array(low), pa.array(ids), pa.array(places.astype(np.int32)), pa.array(settled)],
                                          ["high", "low", "id", "at", "settled"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for key, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                words = _words(text.as_py(), True)
                starts = _around(places, length, window, words.shape[1])
                found.append((key, starts, window_hashes(words, window)[:, starts]))
                size += len(starts)
                if size > HELD_WINDOWS:
                    yield settle(found)
                    found, size = [], 0
        yield settle(found)

    return texts.mapInArrow(run, "high long, low long, id long, at int, settled boolean")


def _firsts(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each of the sorted hashes, the place of the first equal one."""
    new = np.ones(len(high), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    return np.maximum.accumulate(np.where(new, np.arange(len(high)), 0))


def _later(windows: DataFrame) -> DataFrame:
    """Per text, the places of windows that also start earlier: settled ones, and all but the first of the open ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((4, 0), np.int64)  # the first of the window that may run on
        for batch in batches:
            settled, *columns = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            now = np.concatenate([last, np.stack(columns)], axis=1)
            first = now[:, _firsts(now[0], now[1])]
            later = settled | (now != first).any(axis=0)[last.shape[1]:]
            last = first[:, -1:]
            yield pa.RecordBatch.from_arrays([pa.array(columns[2][later]), pa.array(columns[3][later].astype(np.int32))], ["id", "at"])

    spot = F.when(F.col("settled"), F.xxhash64("id", "at")).otherwise(F.col("high"))
    sorted_rows = windows.repartition(spot).sortWithinPartitions("settled", "high", "low", "id", "at")
    return (sorted_rows.select("settled", "high", "low", "id", F.col("at").cast("long")).mapInArrow(run, "id long, at int")
            .groupBy("id").agg(F.collect_list("at").alias("places")))


def _copies(texts: DataFrame, folder: str) -> DataFrame:
    """Per id, the digests of those of its texts that stand whole under a smaller id (``copied``)."""
    whole = texts.select("id", F.sha1("text").alias("digest"))
    first = staged(whole.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last"), folder, "copied")
    return whole.join(first.hint("merge"), "digest").where("id > first").groupBy("id").agg(F.collect_set("digest").alias("copied"))


def _cut(texts: pa.Array, copied: pa.Array, places: pa.Array, window: int) -> tuple[list[bytes], list[int], list[int]]:
    """The words that stay, how many there were, and how many go."""
    kept, sizes, gone = [], [], []
    for text, copy, starts in zip(texts, copied, places, strict=True):
        words = list(chain.from_iterable(word_blocks((text.as_py() or "").encode())))
        sizes.append(len(words))
        if copy.as_py() and len(words) >= window:
            words = []
        elif starts.is_valid:
            at = starts.values.to_numpy()
            at = at[at <= len(words) - window]  # another text may share the id
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + window, -1)
            words = list(compress(words, (np.cumsum(edges)[:-1] == 0).tolist()))
        gone.append(sizes[-1] - len(words))
        kept.append(b" ".join(words))
    return kept, sizes, gone


def without_repeated_passages(docs: DataFrame, folder: str, key: str = "doc_id", window: int = 20,
                              kept: str = "kept", words: str = "n_words", removed: str = "n_removed") -> DataFrame:
    """Remove every word that lies in ``window`` consecutive words which also start earlier.

    Earlier means in a text with a smaller ``key`` (a long), or further up in the
    same text. All windows are judged on the texts as they are. Words are parted
    by ASCII white space and compared as they stand. Adds ``kept`` (the words
    that stay, with a space between them), ``words`` and ``removed`` (numbers of
    words) to all rows and columns. A null text has no words. Rows that share a
    key count as one text: exact copies of a row all stay.

    Texts that stand whole under a smaller key are told by a digest, so groups of
    copies are compared once. The texts themselves are shuffled by key one time
    and used from there twice.
    """
    if window < 1:
        raise ValueError("window must be 1 or more")
    place, copy = free_name(docs, "places"), free_name(docs, "copied")
    id_, text = F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text")
    texts = docs.select(id_, text)
    copies = staged(_copies(texts, folder), folder, "copies").select(F.col("id").alias(f"{copy}_id"), F.col("copied").alias(copy))

    def beside(places: DataFrame) -> DataFrame:
        """All rows, and what is known about their ids."""
        places = places.select(F.col("id").alias(f"{place}_id"), F.col("places").alias(place))
        by_id = docs[key].cast("long")
        both = docs.join(copies.hint("merge"), by_id == copies[f"{copy}_id"], "left").join(places.hint("merge"), by_id == places[f"{place}_id"], "left")
        return both.withColumn(copy, F.coalesce(F.array_contains(copy, F.sha1("text")), F.lit(False))).drop(f"{copy}_id", f"{place}_id")

    def open_texts(places: DataFrame) -> DataFrame:
        """The texts to look into again. The others stay as empty rows: a filter would keep Spark from using the shuffled texts twice."""
        asked = ~F.col(copy) & F.col(place).isNotNull()
        return beside(places).select(id_, F.when(asked, text).alias("text"), F.when(asked, F.col(place)).otherwise(F.array().cast("array<int>")).alias("places"))

    length, *longer = lengths(window)
    found = _repeated(_short(texts, length, window - length + 1), folder, length)
    for size in longer[:-1]:
        found = _repeated(_short(open_texts(staged(found, folder, f"places_{length}")), size, 1, length), folder, size)
        length = size
    later = _later(_long(open_texts(found), length, window))

    def work(rows: pa.RecordBatch) -> list[pa.Array]:
        texts, sizes, gone = _cut(*(rows.column(c) for c in ("text", copy, place)), window)
        return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())]

    return with_columns(beside(later), work, f"`{kept}` string, `{words}` long, `{removed}` long").drop(place, copy)
