"""Phrases, repeated passages and hard negatives against plain brute-force versions on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargegrid.llm import marks, negatives, phrases, windows, words

ODD = [None, "", " \n\t ", "one", "Ünï cödé 漢字 😀 text", "x" * 5000, "a  b \n  c", "\x1c \x85\xa0 odd　spaces  ", ". . ., ;!", "A.b a,B a b"]


# --- phrases ---------------------------------------------------------------------------------------------------------

def plain_collocations(rows, least, share, most):
    counts, size = {}, Counter()
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            found = re.findall(r"[^\x20\x09]+", piece)
            size[lang or "und"] += len(found)
            for k in (1, 2, 3):
                counts.setdefault(lang or "und", Counter()).update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, c in counts.items():
        best = []
        for phrase, a in c.items():
            longer = [b for other, b in c.items() if len(other) == 3 and phrase in (other[:2], other[1:]) and b >= least]
            if len(phrase) > 1 and a >= least and all(100 * b < share * a for b in longer):
                score, k = min((1_000_000 * a * a // (c[phrase[:k]] * c[phrase[k:]]), k) for k in range(1, len(phrase)))
                best.append((-score, -a, " ".join(phrase).encode(), c[phrase[:k]], c[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, size[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:most])]
    return sorted(out)


def talk(seed, n):
    rng, common = random.Random(seed), ["Of The", "in", "the", "é", "new york city", "salt, pepper", "red\tfox", "a", "b"]
    return "".join(rng.choice(common) + rng.choice([" ", " ", "  ", ". ", "\n"]) for _ in range(n))


@pytest.mark.parametrize("held", [40, 1 << 22])
def test_phrases_match_plain_counts(spark, documents, folder, monkeypatch, held):
    monkeypatch.setattr(phrases, "HELD_PLACES", held)
    monkeypatch.setattr(words, "BLOCK_BYTES", 60)
    rows = [(i, talk(i, 40), [None, "en", "de"][i % 3]) for i in range(60)] + [(100 + i, t, "en") for i, t in enumerate(ODD * 3)]
    table = documents(rows).withColumns({"phrase": F.lit(1), "times": F.lit("x")})
    for least, share, most in ((3, 50, 2000), (10, 80, 7)):
        got = phrases.collocations(table, f"{folder}/{least}", least=least, share=share, most=most)
        assert sorted(map(tuple, got.collect())) == plain_collocations([(t, lang) for _, t, lang in rows], least, share, most)


def test_phrases_of_nothing(documents, folder):
    assert phrases.collocations(documents([]), folder).count() == 0
    assert phrases.collocations(documents([(1, None), (2, "")]), f"{folder}/empty").count() == 0


def test_scores_beyond_64_bits(spark):
    # Made-up counts: 1,000,000 * a * a has 31 digits here.
    a, left, right = 3_000_000_000_000, 3_000_000_000_001, 4_000_000_000_000
    row = spark.createDataFrame([(a, [left], [right])], "times long, lefts array<long>, rights array<long>")
    got = row.select(F.transform(F.arrays_zip("lefts", "rights"), phrases._cut)[0]["score"]).first()[0]
    assert got == 1_000_000 * a * a // (left * right)


def test_marks_hold_every_hash(spark, folder):
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 64, 5000, np.uint64)
    spark.createDataFrame([(int(h),) for h in hashes.view(np.int64)], "hash long").write.parquet(f"{folder}/hashes")
    found = marks.marks_of(spark.read.parquet(f"{folder}/hashes"), "hash")
    assert found.has(hashes).all() and found.has(rng.integers(0, 1 << 64, 5000, np.uint64)).mean() < 0.1


# --- repeated passages -----------------------------------------------------------------------------------------------

def plain_passages(rows, window):
    parts, first = [(i, (t or "").encode().split()) for i, t in rows], {}
    for i, w in parts:
        for s in range(len(w) - window + 1):
            at = tuple(w[s:s + window])
            first[at] = min(first.get(at, (i, s)), (i, s))
    out = []
    for i, w in parts:
        gone = {j for s in range(len(w) - window + 1) if first[tuple(w[s:s + window])] != (i, s) for j in range(s, s + window)}
        out.append((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out)


@pytest.mark.parametrize("window", [1, 5, 20, 32])
def test_repeated_passages_match_plain_windows(documents, folder, monkeypatch, window):
    monkeypatch.setattr(windows, "HELD_WINDOWS", 100)
    rng = random.Random(window)
    shared = [[f"s{k}w{rng.randrange(40)}" for _ in range(rng.randrange(window // 2 + 1, 3 * window + 2))] for k in range(12)]
    rows = []
    for i in range(80):
        own = [f"w{rng.randrange(9)}" for _ in range(rng.randrange(60))]
        for part in rng.sample(shared, rng.randrange(4)):
            at = rng.randrange(len(own) + 1)
            own[at:at] = part
        rows.append((i * 3 % 101, " ".join(own)))
    rows += [(200 + i, t) for i, t in enumerate(ODD)]
    rows += [(300, rows[5][1]), (301, "again and " * 70), (302, rows[6][1] + " end"), (7000, rows[7][1]), (7000, rows[7][1]), (rows[8][0], rows[8][1])]
    table = documents(rows).withColumns({"places": F.lit(1), "id": F.lit("x")}).repartition(5)
    got = windows.without_repeated_passages(table, folder, window=window)
    assert got.columns == [*table.columns, "kept", "n_words", "n_removed"]
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got.collect()) == plain_passages(rows, window)


def test_repeated_passages_of_nothing(documents, folder):
    assert windows.without_repeated_passages(documents([]), folder).count() == 0


# --- hard negatives --------------------------------------------------------------------------------------------------

def plain_negatives(rows, chosen):
    rows = sorted((i, k, np.floor(np.array(v, float) * 256)) for i, v, k in rows
                  if k is not None and v is not None and all(x is not None and np.isfinite(x) for x in v))
    out = []
    for a, k, v in (r for r in rows if chosen(r[0])):
        near = sorted((-int(v @ w), i, m) for i, m, w in rows if i != a)
        for p, positive, _ in [x for x in near if x[2] == k][:5]:
            fit = [(i, -s) for s, i, m in near if m != k and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(a, positive, n + 1, i, -p, s) for n, (i, s) in enumerate(fit[:3])]
    return sorted(out)


@pytest.mark.parametrize("small", [True, False])
def test_hard_negatives_match_all_pairs(spark, folder, monkeypatch, small):
    if small:
        for name, value in (("CELL_ROWS", 60), ("BLOCK_ROWS", 50), ("BLOCK_ASKS", 15), ("LEAF_ROWS", 10)):
            monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.4).tolist(), int(rng.integers(4))) for i in range(500)]
    rows += [(1000 + i, rows[10][1], i % 3) for i in range(90)]  # one very common vector
    rows += [(2000, None, 1), (2010, [None] * 8, 1), (2020, [float("nan")] * 8, 1), (2030, [0.0] * 8, 1), (2040, rows[3][1], None), (2050, [1e-9] * 8, 2)]
    table = spark.createDataFrame([*rows, rows[20]], "vec_id long, embedding array<double>, label int").withColumns({"id": F.lit("x"), "cell": F.lit(2)})
    got = negatives.hard_negatives(table.repartition(3), "vec_id % 10 = 0", folder)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_hard_negatives_of_little(spark, folder):
    table = spark.createDataFrame([(1, [1.0, 0.5], "a"), (2, [1.0], "a"), (3, [0.9], "b"), (4, [], "b")], "vec_id long, embedding array<float>, label string")
    got = negatives.hard_negatives(table, "vec_id = 1", folder).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 65536, 58880)]
    assert negatives.hard_negatives(table.where("false"), "true", f"{folder}/none").count() == 0
    assert negatives.hard_negatives(table.where("vec_id = 1"), "true", f"{folder}/one").count() == 0
    with pytest.raises(ValueError):
        negatives.hard_negatives(spark.createDataFrame([(1, [1e9], 1)], "vec_id long, embedding array<double>, label int"), "true", f"{folder}/long")
