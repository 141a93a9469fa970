"""Document operators against plain brute-force versions on small made-up texts."""

import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chargegrid.llm import bpe, language, lines, mixing, queries, simhash, tokenfiles, words

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew alder beech".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


ODD = [None, "", " \n\t ", "one", "two words", "Ünï cödé 漢字 😀 text", "x" * 5000, "a  b \n  c", "the end<|endoftext|> and more", "\x1c \x85\xa0 odd spaces  "]


# --- near-duplicates -------------------------------------------------------------------------------------------------

def plain_fingerprint(text, n=4):
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def test_fingerprint_of_long_and_odd_texts(monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 50)
    for text in [*ODD, prose(1, 3), prose(1, 4), prose(2, 500)]:
        assert simhash.fingerprint((text or "").encode(), 4) == plain_fingerprint(text)


def test_near_duplicates_match_all_pairs(spark, documents, folder):
    rng, rows = random.Random(3), [(i, t) for i, t in enumerate(ODD)]
    for i in range(40):
        base = prose(100 + i, 150).split()
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows) * 7, " ".join(copy)))
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(rows), folder).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)


def test_every_close_fingerprint_is_linked(spark, folder):
    from chargegrid.llm.components import components
    rng, prints = random.Random(5), set()
    for _ in range(60):
        at = rng.getrandbits(64)
        for _ in range(40):
            prints.add(at)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                at ^= 1 << bit
    prints = sorted(prints)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "id long, fingerprint long"))
    got = {r.node: r.root for r in components(links, folder).collect()}
    want = plain_components(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: got.get(i, i) for i in want} == want


def test_a_crowded_key_is_compared_in_blocks(spark, folder, monkeypatch):
    from chargegrid.llm.components import components
    rng = np.random.default_rng(6)
    prints = np.unique(rng.integers(0, 1 << 14, 900)) << 43  # equal in two segments, so all share keys
    keys, rows = simhash.spread_keys(np.full(len(prints), 5), prints, np.full(len(prints), 14))
    assert np.unique(keys, return_counts=True)[1].max() < 250 and (np.bincount(rows) == 13).all()
    monkeypatch.setattr(simhash, "CROWD", 128)
    links = simhash.link_fingerprints(spark.createDataFrame(list(enumerate(prints.tolist())), "id long, fingerprint long"), 1)
    assert links.count() > 0 and "Union" in links._jdf.queryExecution().toString()
    got = {r.node: r.root for r in components(links, folder).collect()}
    want = plain_components(range(len(prints)), lambda a, b: int(prints[a] ^ prints[b]).bit_count() <= 1)
    assert {i: got.get(i, i) for i in want} == want and len(set(want.values())) > 20


def test_near_duplicates_of_nothing(documents, folder):
    assert simhash.near_duplicates(documents([]), folder).count() == 0


# --- mixing ----------------------------------------------------------------------------------------------------------

def test_mix_meets_targets(documents, folder):
    rows = [(i, prose(i, 5 + i % 50), None, ["b", "a", None, "c", "tiny"][min(i % 7, 4) if i > 8 else i % 4]) for i in range(900)]
    rows += [(900 + i, t, None, "odd") for i, t in enumerate(ODD)]
    got = mixing.mix(documents(rows), folder, [5, 2, 1]).collect()
    assert len(got) == len(rows)
    total = sum(r["size"] for r in got)
    targets = {r.source: (r.source_size, r.target) for r in got}
    assert sum(t for _, t in targets.values()) == pytest.approx(total)
    free = {}
    for place, name in enumerate(sorted((s for s in targets if s is not None)) + [None]):
        size, target = targets[name]
        assert size == sum(r["size"] for r in got if r.source == name) and target <= 3 * size + 1e-6
        if target < 3 * size - 1e-6:
            free[name] = target / [5, 2, 1][place % 3]
        taken = [r["size"] * r.copies for r in got if r.source == name]
        assert abs(sum(taken) - target) <= max(r["size"] for r in got if r.source == name) / 2 + 1e-6
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert all(r.copies <= 3 or r["size"] == 0 for r in got)


def test_mix_of_nothing(documents, folder):
    assert mixing.mix(documents([]), folder, [1]).count() == 0


# --- byte-level BPE --------------------------------------------------------------------------------------------------

def test_ids_are_those_of_the_tokenizer():
    path, rng = queries.tokenizer_file(), random.Random(8)
    plain = Tokenizer.from_file(path)
    unsplit = ["".join(rng.choice("abcdethin") for _ in range(rng.randrange(20, 900))) for _ in range(60)]
    mixed = ["".join(rng.choice(" \n\t.'sa<é 漢1\x1c\xa0") for _ in range(rng.randrange(40))) for _ in range(800)]
    for leaf in (8, 4096):
        own = bpe.ByteBpe(path, leaf=leaf)
        for text in [*filter(None, ODD), *unsplit, *mixed, " " * 700 + "x", "!" * 999 + "'s"]:
            ids = plain.encode(text, add_special_tokens=False).ids
            assert own.encode(text).tolist() == ids
            assert own.decode(ids) == plain.decode(ids, skip_special_tokens=False) == text


def test_round_trip_in_spark(documents):
    rows = bpe.round_trip(documents(list(enumerate(ODD))), queries.tokenizer_file()).collect()
    assert [r.decoded for r in rows] == [t or "" for t in ODD]
    assert bpe.round_trip(documents([]), queries.tokenizer_file()).count() == 0


def test_token_files_know_their_documents(spark, documents, folder):
    texts = ODD + [prose(i, i) for i in range(60)]
    places = tokenfiles.write_token_files(documents(list(enumerate(texts))).repartition(3), folder, queries.tokenizer_file(), 50256)
    own = bpe.ByteBpe(queries.tokenizer_file(), special=False)
    for block in (7, 64, 1 << 20):
        counts = tokenfiles.document_tokens(spark, places.select("path").distinct(), f"{folder}/{block}", 50256, block)
        got = {r.doc_id: r.n_tokens for r in places.join(counts, ["path", "place"]).collect()}
        assert counts.count() == len(texts) and got == {i: len(own.encode(t or "")) for i, t in enumerate(texts)}


def test_unfinished_last_document(spark, folder):
    from chargegrid.llm.files import create
    path, _, out = create(folder + "/files", ".bin")
    out.write(bytes([1, 0, 9, 0, 9, 0, 2, 0, 3, 0]))
    out.close()
    got = tokenfiles.document_tokens(spark, spark.createDataFrame([(path,)], "path string"), folder, 9, 2)
    assert [(r.place, r.n_tokens) for r in got.orderBy("place").collect()] == [(0, 1), (1, 0), (2, 2)]


# --- languages -------------------------------------------------------------------------------------------------------

def test_held_out_languages(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).select("doc_id", "lang")
    got = queries.document_languages(spark, mid_dir).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)


def test_mixed_and_empty_texts(documents):
    def talk(letters, n, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    model = language.train(documents([(i, talk("abcde" if i % 2 else "vwxyz", 80, i), "one" if i % 2 else "two") for i in range(30)] + [(99, None, "three"), (98, "no label")])
                           .withColumnRenamed("doc_id", "key"))
    assert model.languages == ["one", "two"]
    lang, score = model.predict(talk("abcde", 300, 77) + " " + talk("vwxyz", 100, 78))
    assert lang == "one" and 0.7 < score < 0.8
    assert model.predict(talk("vwxyz", 50, 79)) == ("two", 1.0)
    assert [model.predict(t)[0] for t in (None, "", "12 !? 34")] == ["und"] * 3
    assert language.train(documents([]).withColumnRenamed("doc_id", "key")).predict("text") == ("und", 0.0)


def test_long_texts_count_alike(monkeypatch):
    text = prose(4, 800)
    whole = dict(zip(*(x.tolist() for x in language.trigrams(text)), strict=True))
    monkeypatch.setattr(language, "SLICE", 100)
    parts = dict(zip(*(x.tolist() for x in language.trigrams(text)), strict=True))
    assert parts == whole


@pytest.mark.parametrize("text", ["a" + "1" * (1 << 20), "1" * (1 << 20) + "a", "1" * (1 << 20) + "a1"])
def test_a_letter_at_the_end_of_a_very_long_text_counts(documents, text):
    model = language.train(documents([(1, "some words", "en")]).withColumnRenamed("doc_id", "key"))
    assert model.predict(text) == ("en", 1.0) and model.predict(text.replace("a", "2")) == ("und", 0.0)


# --- repeated lines --------------------------------------------------------------------------------------------------

def test_repeated_passage_goes_and_the_rest_stays(documents, folder):
    passage = [prose(500 + i, 9) for i in range(14)]
    rows = [(i, "\n".join([prose(1000 + 20 * i + j, 7) for j in range(i % 4 + 3)] + (passage if i % 3 == 0 else []) + [prose(2000 + 20 * i + j, 7) for j in range(4)]))
            for i in range(30)]
    rows += [(100, rows[1][1]), (101, rows[0][1]), (102, "same line\nsame line\nsame line\nsame line"), (103, "only line"), (104, "only line")]
    rows += [(200 + i, t) for i, t in enumerate(ODD)]
    before = dict(rows)
    got = {r.doc_id: r for r in lines.dedup_lines(documents(rows), folder).collect()}
    assert set(got) == set(before)
    assert got[0].text == before[0]
    for i in range(1, 30):
        kept = (got[i].text or "").split("\n")
        own = [x for x in before[i].split("\n") if x not in passage]
        assert [x for x in kept if x not in passage] == own
        assert got[i].lines_removed == len(before[i].split("\n")) - len(kept)
        assert (got[i].lines_removed >= 6) == (i % 3 == 0)
    assert got[100].text == "" and got[101].text == ""
    assert all(got[i].text == before[i] for i in (103, 104, 200, 201, 206, 208))
    assert lines.dedup_lines(documents([]), f"{folder}/none").count() == 0


def test_a_repeated_line_goes_only_if_it_is_long(spark, documents, folder):
    # Made-up words: 51 make a passage, 50 do not.
    long, short = (" ".join(f"w{i}" for i in range(n)) for n in (51, 50))
    rows = [(1, f"one\n{long}\ntwo\n{short}"), (2, f"{short}\nthree\n{long}"), (3, long), (4, short)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in lines.dedup_lines(documents(rows), folder).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"{short}\nthree", 1), 3: ("", 1), 4: (short, 0)}


def test_short_passages_go_whole_in_any_surroundings(documents, folder):
    # Made-up lines; by their numbers of words, every passage has over 50 and no line has over 50 unless it stands beside short ones.
    shapes = [(30, 21), (26, 25), (7, 25, 25, 3), (20, 20, 20), (2, 45, 2, 2), (15, 15, 15, 15, 15), (9, 9, 9, 9, 9, 9), (4, 60, 5), (60, 0, 60), (3, 30, 0, 0, 30, 30, 2)]
    passages = [[prose(3000 + 10 * i + j, n) for j, n in enumerate(shape)] for i, shape in enumerate(shapes)]
    rows, own = [], {}
    for i in range(8 * len(passages)):
        above, below = ([prose(5000 + 20 * i + 10 * side + j, 8) for j in range((i // len(passages) + side) % 4)] for side in (0, 1))
        rows.append((i, "\n".join(above + passages[i % len(passages)] + below)))
        own[i] = rows[-1][1] if i < len(passages) else "\n".join(above + below)
    got = {r.doc_id: r.text for r in lines.dedup_lines(documents(rows), folder).collect()}
    assert got == own


def test_first_of_overlapping_repeats_stays_whole(documents, folder):
    one, two = prose(1, 20), prose(2, 20)
    runs = lines.long_runs([one.encode(), two.encode()] * 3)
    assert runs == {(0, 3), (1, 4), (2, 5), (3, 6)}
    got = lines.dedup_lines(documents([(1, "\n".join([one, two] * 30))]), folder).first()
    assert got.text.startswith("\n".join([one, two, one])) and got.lines_removed >= 50


# --- pipeline --------------------------------------------------------------------------------------------------------

def test_stages_with_odd_rows_and_clashing_columns(spark, documents):
    texts = [prose(i, 60) for i in range(20)]
    rows = [(i, t, "en" if i % 3 else None, "s" + str(i % 3)) for i, t in enumerate(texts + [texts[0], "123 456", *ODD])]
    docs = documents(rows).withColumns({"found": F.lit(1), "copies": F.lit("x"), "lines_removed": F.lit(2), "component_id": F.lit(3)})
    for table in (docs, docs.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, "")
            if name != "tokens":
                assert out.columns == table.columns
            if table is docs and name == "language":
                assert {r.doc_id for r in out.collect()} >= set(range(21)) and out.where("doc_id = 21").isEmpty()
            if table is docs and name == "near_duplicates":
                assert {r.doc_id for r in out.where("doc_id <= 20").collect()} == set(range(20))
            assert out.count() >= (5 if table is docs else 0)


def test_documents_that_share_an_id_are_judged_apart(spark, documents):
    one, two = prose(1, 80), prose(2, 80)
    docs = documents([(1, one), (2, two), (2, one), (3, two), (4, "alone"), (4, "alone"), (5, None), (5, None)])
    out = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id, r.text or "") for r in out.collect()) == [(1, one), (2, two), (4, "alone"), (5, "")]


def test_pipeline_decodes_to_its_texts(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    assert out.count() > 100 and out.where("not exact").isEmpty()
