"""Vector operators against brute force, and archives after a round trip.  All rows are made up for the tests."""

import gzip
import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from mietwerk.llm import embedding_dedup
from mietwerk.llm import nearest as nearest_module
from mietwerk.llm.embedding_dedup import code_shape, near_duplicate_vectors
from mietwerk.llm.nearest import nearest
from mietwerk.llm.warc import archive_pages, normalise, read_records, records, write_archives

SCHEMA = "vec_id long, embedding array<double>, label int, doc int, id int"


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(2)
    x = r.normal(size=(400, 16))
    x[100:200] = x[100] + 0.08 * r.normal(size=(100, 16)) * np.abs(x[100]).mean()
    x[200:260] = x[200]
    rows = [(i, v.tolist(), i % 3, 1, 2) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [1.0] * 3, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    return rows + [(1000 + i, v, 0, 1, 2) for i, v in enumerate(odd)] + [(2000, x[200].tolist(), None, 1, 2)], x


def test_links_and_components(spark, vectors):
    rows, x = vectors
    got = {r.doc.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(len(x)) % 3
    link = (u @ u.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(link, False)
    assert sum(got[i][0] for i in range(len(x))) >= 0.97 * link.sum()
    assert all(got[i][0] <= link[i].sum() for i in range(len(x)))
    assert [got[i] for i in (200, 201, 202)] == [(19, 200, True), (19, 201, True), (19, 202, True)]
    assert all(got[i] == (0, i, True) for i in (*range(1000, 1007), 2000))


def test_links_of_long_vectors_near_the_limit(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(300, 384))
    turned = x + 0.37 * np.linalg.norm(x, axis=1, keepdims=True) * (lambda y: y / np.linalg.norm(y, axis=1, keepdims=True))(r.normal(size=x.shape))
    rows = [(i, v.tolist(), 0, 1, 2) for i, v in enumerate(np.concatenate([x, turned]))]
    near = np.einsum("ij,ij->i", x, turned) / np.linalg.norm(x, axis=1) / np.linalg.norm(turned, axis=1) >= 0.93
    got = {r.doc.vec_id: r.component_id for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    found = np.array([got[300 + i] == i for i in range(300)])
    assert near.sum() > 100 and found[near].mean() >= 0.9 and not found[~near].any()


def test_links_of_many_like_vectors_take_little_memory():
    n, random = 1500, np.random.default_rng(0)
    x = 1 + random.normal(0, 0.01, (n, 64))
    zero, bits = pa.array(np.zeros(n, np.int64)), pa.array([b"\0"] * n)
    rows = pa.table({**dict.fromkeys(("label", "part", "key", "low", "high", "block"), zero), "id": pa.array(np.arange(n)),
                     "copies": pa.array(np.ones(n, np.int64)), "code": bits, "vector": pa.array(list(x))})
    tracemalloc.start()
    links = embedding_dedup._linker(64, 8, 3, 0.93)(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(links.column("links").to_pylist()) == {n - 1} and set(links.column("other").to_pylist()) == {0}
    assert peak < 100e6


def test_parts_grow_with_the_rows():
    part, parts, _ = code_shape(5_000, 0.93)
    assert (part, parts) == (8, 8)
    assert code_shape(10**9, 0.93)[0] > 20 and code_shape(10**9, 0.93)[1] > parts


def test_nearest_neighbours(spark, vectors):
    rows, x = vectors
    df = spark.createDataFrame(rows, SCHEMA)
    got = nearest(df, df.where("vec_id % 20 = 0"), k=5).collect()
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 20):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in mine], [u[q] @ u[r.vec_id] for r in mine], atol=1e-12)
        near = u @ u[q]
        near[q] = -2
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(400), -near.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 100
    assert [r.vec_id for r in sorted((r for r in got if r.query_id == 240), key=lambda r: r["rank"])] == [200, 201, 202, 203, 204]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(i, [1.0, float(i)], 0, 1, 2) for i in range(4)], SCHEMA)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in nearest(few, few.where("vec_id = 0")).collect()) == [(0, 1, 1), (0, 2, 2), (0, 3, 3)]
    assert nearest(few.where("false"), few.where("false")).count() == 0
    assert near_duplicate_vectors(few.where("false")).count() == 0


def test_archives_round_trip(spark):
    page = "<p>é" + "x" * 2000
    rows = [(1, "http://a.example/ä b", page), (7, None, page), (3, "u", page), (4, "u", "short"), (5, "u", "short"), (6, "u\r\nX: y", None), (8, "u", ""),
            (9, "http://a.example/" + "ä" * 15_000, "long address")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archive_pages(pages).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        again = i in (1, 3)
        assert got[i] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 7 if again else None)
    written = write_archives(pages)
    for r in normalise(written).collect():
        raw = bytes(r.content)
        for e in r["index"]:
            member = gzip.decompress(raw[e.offset:e.offset + e.length])
            assert member.startswith(b"WARC/1.1\r\n") and e.record_id.encode() in member
        assert list(records(raw)) == [gzip.decompress(raw[e.offset:e.offset + e.length]) for e in r["index"]]
    assert {r.page_id: r.payload for r in read_records(normalise(written)).collect()}[4] == b"short"
    assert archive_pages(pages.where("false")).count() == 0


def test_truncated_archive_is_an_error():
    whole = gzip.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nonly a part")
    with pytest.raises(ValueError):
        list(records(whole))


def test_hashed_queries_are_not_broadcast(spark, monkeypatch, capsys):
    rows = spark.createDataFrame([(i, [float(i % 7), 1.0, float(i % 5)]) for i in range(200)], "vec_id long, embedding array<double>")
    write = nearest_module.staged

    def planned(df, name):
        if name == "nearest_found":
            df.explain()
        return write(df, name)

    monkeypatch.setattr(nearest_module, "staged", planned)
    assert nearest(rows, rows.where("vec_id < 4"), k=3).count() == 12
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "BuildLeft" not in plan
