"""Archives, shards and vector operators against plain versions on small made-up rows."""

import base64
import hashlib
import io
import random

import numpy as np
import pytest

from chargegrid.llm import hamming, sharding, vectors, warc
from chargegrid.llm.components import components


def test_archives_give_back_all_pages(spark, folder):
    html = [None, "", "<p>a</p>", "<p>a</p>", "ü" * 9, "x" * 700_000, "<p>a</p>", None, "WARC/1.1\r\n\r\n"]
    urls = ["http://a/1", None, "http://a/ü b\r\nX: y"] * 3
    pages = spark.createDataFrame([(i * 3, u, h) for i, (u, h) in enumerate(zip(urls, html, strict=True))], "page_id long, url string, html string")
    archives = warc.archive_pages(pages.repartition(2), folder)
    got = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(spark, archives, payload=True).collect()}
    for i, text in enumerate(html):
        payload, r = (text or "").encode(), got[i * 3]
        first = html.index(text) if text else 0
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", f"urn:page:{first * 3}"))
        assert (bytes(r.payload), r.verified) == ((payload, True) if first == i else (b"", None))
    least = warc.read_archives(spark, warc.archive_pages(pages, f"{folder}/least", least=1))
    assert least.where("record_type = 'revisit'").count() == 2
    assert warc.read_archives(spark, warc.archive_pages(pages.where("false"), f"{folder}/none")).count() == 0


def test_very_long_addresses(spark, folder):
    url = "http://a/" + "x" * 3_000_000
    pages = spark.createDataFrame([(1, url, "<p>a</p>"), (2, url, None)], "page_id long, url string, html string")
    got = warc.read_archives(spark, warc.archive_pages(pages, folder)).orderBy("record_id").collect()
    assert [(r.target_uri, r.payload_bytes, r.verified) for r in got] == [(url, 8, True), (url, 0, True)]


def test_broken_archives_are_noticed():
    row = {"record_id": "urn:page:1", "record_type": "response", "target_uri": None, "payload": b"some text", "payload_bytes": 9,
           "sha1": hashlib.sha1(b"some text").hexdigest(), "refers_to": None}
    good = warc._member(row, "2026-01-01T00:00:00Z")
    assert [r["verified"] for r in warc.read_records(io.BytesIO(good + good))] == [True, True]
    other = warc._member(row | {"payload": b"same size"}, "2026-01-01T00:00:00Z")
    assert [r["verified"] for r in warc.read_records(io.BytesIO(other))] == [False]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(good + good[:-20])))


def test_permutation_and_its_inverse():
    for n in (1, 2, 3, 5, 16, 17, 1000, 4097):
        out = sharding.permute(np.arange(n), n, seed=7)
        assert sorted(out.tolist()) == list(range(n))
        assert (sharding.permute(out, n, seed=7, back=True) == np.arange(n)).all()


def test_shards_are_even_and_repeatable(spark, folder):
    ids = random.Random(1).sample(range(10_000), 1003) + [5, 5, 5]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "id long, row_number string")
    one = sharding.shard_rows(rows, ["id"], 7, f"{folder}/a").collect()
    two = sharding.shard_rows(rows.repartition(5), ["id"], 7, f"{folder}/b").collect()
    assert sorted(one) == sorted(two) and len(one) == len(ids)
    slots = {s: sorted(r.slot for r in one if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_rows(rows.where("false"), ["id"], 7, f"{folder}/c").count() == 0


def test_nearest_codes_match_brute_force(spark, folder):
    rng = random.Random(2)
    codes = {i: rng.getrandbits(64) for i in range(400)}
    for i in range(100, 160):
        codes[i] = codes[7] ^ (1 << rng.randrange(62)) * (i % 3)
    table = spark.createDataFrame([(i, c - (1 << 64) if c >> 63 else c) for i, c in codes.items()] + [(900, None)], "id long, code long")
    got = hamming.nearest_codes(table, table.where("id % 20 = 0"), folder, 10).collect()
    for q in range(0, 400, 20):
        want = sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:10]
        assert [(r.distance, r.id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == want
    few = table.where("id < 3")
    assert hamming.nearest_codes(few, few, f"{folder}/few", 10).count() == 6
    assert hamming.nearest_codes(table.where("false"), table.where("false"), f"{folder}/none", 10).count() == 0


def test_repeated_ids_take_one_rank(spark, folder):
    rng = random.Random(3)
    rows = [(i, rng.getrandbits(63)) for i in range(200)]
    rows += rows[:40] * 2 + [(i, rng.getrandbits(63)) for i in range(0, 200, 3)]
    table = spark.createDataFrame(rows, "id long, code long")
    got = hamming.nearest_codes(table, table.where("id % 20 = 0"), folder, 10).collect()
    for q in range(0, 200, 20):
        nearest = {i: min((a ^ b).bit_count() for x, a in rows if x == q for y, b in rows if y == i) for i in range(200) if i != q}
        want = sorted((d, i) for i, d in nearest.items())[:10]
        assert [(r.distance, r.id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == want


def test_wide_vectors_have_no_sign_code(spark):
    table = spark.createDataFrame([([1.0] * 65,)], "v array<float>")
    with pytest.raises(Exception, match="64 components"):
        table.select(hamming.sign_code(table.v)).collect()


def test_sign_codes(spark):
    table = spark.createDataFrame([([1.0, -1.0, 0.5],), ([float("nan")],), ([None],), (None,), ([],)], "v array<float>")
    assert [r[0] for r in table.select(hamming.sign_code(table.v)).collect()] == [5, None, None, None, 0]


@pytest.mark.parametrize("cell_rows", [16, 2048])
def test_near_vectors_match_all_pairs(spark, folder, monkeypatch, cell_rows):
    monkeypatch.setattr(vectors, "CELL_ROWS", cell_rows)
    rng, rows = np.random.default_rng(4), []
    for group in range(60):
        base = rng.normal(size=6)
        for _ in range(rng.choice([1, 2, 9])):
            rows.append((len(rows) * 3 % 1009, (base + rng.normal(size=6) * 0.09).tolist(), int(group % 3)))
    rows += [(2000 + i, rows[0][1], rows[0][2]) for i in range(40)] + [(2100, [x * 2 for x in rows[0][1]], rows[0][2]), (2101, rows[0][1], None)]
    rows += [(3000, None, 1), (3001, [], 1), (3002, [0.0] * 6, 1), (3003, [None] * 6, 1), (3004, [float("inf")] * 6, 1), (3005, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = {r.vec_id: r for r in vectors.near_vectors(table, folder).collect()}
    assert len(got) == len(rows)

    def linked(a, b):
        (_, x, k), (_, y, m) = a, b
        if a[0] == b[0] or k is None or k != m or not x or not y or len(x) != len(y) or None in x or None in y:
            return False
        x, y = np.array(x), np.array(y)
        size = np.linalg.norm(x) * np.linalg.norm(y)
        return bool(np.isfinite(size) and size > 0 and x @ y / size >= 0.98)
    root = {r[0]: r[0] for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in rows:
        near = [b[0] for b in rows if linked(a, b)]
        assert got[a[0]].n_links == len(near)
        for b in near:
            x, y = find(a[0]), find(b)
            root[max(x, y)] = min(x, y)
    assert all((got[i].component_id, got[i].kept) == (find(i), find(i) == i) for i in root)
    assert vectors.near_vectors(table.where("false"), f"{folder}/none").count() == 0


def test_crowded_vectors_meet_in_bounded_groups(spark, folder, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 64)
    rng = np.random.default_rng(9)
    points = rng.normal(size=16) + rng.normal(size=(1500, 16)) * 0.2  # one label of near but unequal vectors
    table = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(points)], "vec_id long, embedding array<double>, label int")
    groups, in_cells = [], vectors._in_cells

    def counted(*args):
        cells = in_cells(*args)
        groups.extend(r["count"] for r in cells.groupBy("cell").count().collect())
        return cells

    monkeypatch.setattr(vectors, "_in_cells", counted)
    got = {r.vec_id: r for r in vectors.near_vectors(table, folder).collect()}
    assert max(groups) <= 2 * 3 * 64  # two blocks of 128 on average
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    root = np.arange(len(points))
    while (lower := np.minimum(root, np.where(near, root, len(root)).min(axis=1))).tolist() != root.tolist():
        root = lower
    assert 0 < near.sum() < near.size / 2
    assert [(got[i].n_links, got[i].component_id) for i in range(len(points))] == list(zip(near.sum(axis=1).tolist(), root.tolist(), strict=True))


def test_large_cells_are_cut_again(spark, folder, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 24)
    monkeypatch.setattr(vectors, "PIVOTS", 8)
    monkeypatch.setattr(vectors, "PLACED_ROWS", 500)
    points = np.random.default_rng(12).normal(size=(4000, 3))
    table = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(points)], "vec_id long, embedding array<double>, label int")
    levels, in_blocks = [], vectors._in_blocks

    def watched(members, *args):
        levels.extend(r.n for r in members.selectExpr("size(split(path, '[.]')) AS n").distinct().collect())
        return in_blocks(members, *args)

    monkeypatch.setattr(vectors, "_in_blocks", watched)
    got = vectors.near_vectors(table, folder, cosine=0.9995).collect()
    assert max(levels) >= 3  # an empty text and at least two numbers
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(((unit @ unit.T >= 0.9995).sum(axis=1) - 1).tolist()))


def test_components_of_chains_and_stars(spark, folder):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 900)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (160, 100)], "a long, b long")
    got = {r.node: r.root for r in components(links, folder).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(300, 900)}
    assert components(links.where("false"), f"{folder}/none").count() == 0
