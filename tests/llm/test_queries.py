"""The columns that the jobs on stored tables return, against plain versions on small made-up tables."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from chargegrid.llm import queries
from chargegrid.session import run_dir

TEXTS = [None, "", " \n\t ", "one", "Ünï cödé 漢字 😀 text", "a  b \n  c", "the end<|endoftext|> and more", "\x1c \x85\xa0 odd　spaces  "]


@pytest.fixture(scope="module")
def stored(spark, documents):
    """A folder with documents of five sources, one of them far larger than the others, and pages."""
    folder = run_dir(spark, "tests")
    rows = [(i, t, None, ["web", "Books", None][i % 3]) for i, t in enumerate(TEXTS)]
    rows += [(100 + i, f"word{i % 7} " * (i % 50), "en", "web") for i in range(900)]
    rows += [(2000 + i, "some words of a book " * (i % 9), "en", ["Books", "code", "ärzte", None][i % 4]) for i in range(400)]
    documents(rows).repartition(3).write.parquet(f"{folder}/documents.parquet")
    html = [None, "", "<p>a</p>", "<p>b</p>", "<p>a</p>", "ü", None, "<p>a</p>"]
    pages = [(50 - i, f"http://a/{i}", h) for i, h in enumerate(html)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{folder}/pages.parquet")
    return folder, rows, pages


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_mix_columns(spark, stored):
    folder, rows, _ = stored
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in rows}
    total, taken = Counter(), Counter()
    for i, _, _, source in rows:
        total[source] += size[i]
    order = sorted((s for s in total if s is not None)) + [None]
    weight = {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}
    target, rest, open_ = {}, float(sum(total.values())), set(order)
    while open_:
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > 3 * total[s]}
        target |= {s: 3.0 * total[s] for s in above} if above else share
        rest -= sum(3 * total[s] for s in above)
        open_ = open_ - above if above else set()
    source = {i: s for i, _, _, s in rows}
    got = queries.mix_documents(spark, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.size, r.source_size) == (size[r.doc_id], total[source[r.doc_id]])
        assert r.target == pytest.approx(target[source[r.doc_id]]) and 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 50 for s in order)  # a text has at most 49 words


def test_archive_columns(spark, stored):
    folder, _, pages = stored
    first = {}
    for i, _, h in sorted(pages):
        first.setdefault(h or "", i)
    want = []
    for i, _, h in pages:
        payload, kept = (h or "").encode(), first[h or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((i, len(payload), digest, "response", None) if kept == i else (i, len(payload), digest, "revisit", kept))
    assert sorted(tuple(r)[:5] for r in queries.archive_pages(spark, folder).collect()) == sorted(want)


def test_shard_columns(spark, stored):
    folder, rows, _ = stored
    text, slots = {i: (t or "").encode() for i, t, _, _ in rows}, defaultdict(list)
    for r in queries.shard_documents(spark, folder).collect():
        assert (r.size, r.text_crc32, r.law) == (len(text[r.doc_id]) + 16, zlib.crc32(text[r.doc_id]), "rows")
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_token_columns(spark, stored):
    folder, rows, _ = stored
    plain = Tokenizer.from_file(queries.tokenizer_file())
    plain.no_truncation()
    plain.no_padding()
    want = []
    for i, t, _, _ in rows:
        ids = plain.encode(t or "", add_special_tokens=False).ids
        want.append((i, len(ids), _sha256(",".join(map(str, ids))), _sha256(plain.decode(ids, skip_special_tokens=False))))
    assert sorted(tuple(r)[:4] for r in queries.encode_documents(spark, folder).collect()) == sorted(want)


def test_passage_columns(spark, stored):
    folder, rows, _ = stored
    seen, want = set(), []
    for i, t, _, _ in sorted(rows, key=lambda r: r[0]):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", t or ""), set()
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            gone |= set(range(s, s + 20)) if window in seen else set()
            seen.add(window)
        want.append((i, len(words), len(gone), _sha256(" ".join(w for j, w in enumerate(words) if j not in gone))))
    assert sorted(tuple(r)[:4] for r in queries.documents_without_repeated_passages(spark, folder).collect()) == want
