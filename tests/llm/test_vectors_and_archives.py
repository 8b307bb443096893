"""Nearest neighbours against brute force, and archives against what was put in."""

from base64 import b32encode
from hashlib import sha1

import numpy as np
import pyarrow as pa
import pyarrow.fs

from tallyspark.llm import neighbours, warc


def test_nearest_vectors_reach_their_recall(spark):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((1500, 24)).astype(np.float32)
    x[10:40] = x[9]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0 or vec_id in (9, 9001, 9004)")).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        scores = unit @ unit[q]
        scores[q] = -2
        hits += len(set(np.argsort(-scores)[:5].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 5 * 30
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 9), key=lambda r: r.rank)] == [10, 11, 12, 13, 14]
    assert not {r.query_id for r in found} & {9001, 9004} and all(r.vec_id < 1500 for r in found)


def test_archives_return_every_page(spark, scratch_dir):
    html = ["<p>é</p>", "same", "same", "", None, "x" * 400_000, "same"]
    pages = spark.createDataFrame([(i, "http://a.example/ü b" if i else None, h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    index = warc.write_archives(pages, scratch_dir)
    rows = {r.page_id: r for r in warc.read_archives(index, scratch_dir).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        0: ("response", None), 1: ("revisit", 6), 2: ("revisit", 6), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), 6: ("response", None),
    }
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert rows[i].payload_digest == b32encode(sha1(data).digest()).decode() and rows[i].payload_bytes == len(data)
        assert rows[i].payload is None or rows[i].payload == data
    files = pa.fs.LocalFileSystem()
    for name in {r.bundle for r in index.collect()}:
        sizes = warc.read_seek_table(files.open_input_file(f"{scratch_dir}/{name}"))
        assert len(sizes) == 1 + max(r.frame for r in index.collect() if r.bundle == name)
    assert warc.read_archives(warc.write_archives(pages.limit(0), scratch_dir), scratch_dir).count() == 0
