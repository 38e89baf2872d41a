"""Codes of vectors, against comparing every quarter with every entry."""

import math
import os
from hashlib import sha256

import numpy as np
import pytest

from classlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows):
    """Codes, errors and codebooks with plain whole numbers."""
    kept = [(i, v, l) for i, v, l in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    table = np.array([[math.floor(1024 * x) for x in v] for _, v, _ in kept], dtype=object).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(table, 4, axis=1):
        book = part[:256].copy()
        for turn in range(5):
            distances = ((part[:, None, :] - book[None]) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for e in np.unique(nearest) if turn < 4 else []:
                book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        errors = errors + distances.min(axis=1)
        books.append(book)
    by_label = {}
    for (_, _, label), error in zip(kept, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + int(error)
    digest = sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return {
        i: ("".join(f"{c[k]:02x}" for c in codes), int(errors[k]), by_label[label], digest)
        for k, (i, _, label) in enumerate(kept)
    }


def found(frame):
    rows = frame.collect()
    result = {r[0]: tuple(r)[1:] for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("size", [1, 1e4])
def test_codes_match_comparing_all(spark, size):
    """Also for components so large that floating point would round."""
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(9, 16)) * size
    rows = []
    for i in range(1500):
        vector = (centres[i % 9] + pick.normal(size=16) * size / 9).astype(np.float32).tolist()
        rows.append((i * 3, vector, [None, 4, 5][min(i % 9, 2)]))
    rows += [(9000 + i, rows[7][1], 8) for i in range(300)]  # copies, with equal distances
    rows += [(1, None, 4), (4, [None] + [0.5] * 15, 4), (7, [math.inf] * 16, 4), (10, [math.nan] * 16, None), (13, [0.0] * 16, None)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    assert found(vector_codes.codes_with_label_errors(vectors)) == brute_force(rows)


def test_given_embeddings_match_comparing_all(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    assert found(vector_codes.embedding_codes(spark, path)) == brute_force([tuple(r) for r in rows])


def test_few_short_or_no_vectors(spark):
    rows = [(1, [0.5, -0.5, 1.0, 2.0, 3.0], 1, ""), (2, [0.5], 1, ""), (3, [], None, ""), (3, [], None, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    codes, books = vector_codes.compress(frame)
    assert books.shape == (4, 4, 2)
    assert sorted(r["error"] for r in codes.collect()) == [0, 0, 0, 0]
    for few in (frame.limit(0), frame.where("vec_id = 3")):
        assert vector_codes.codes_with_label_errors(few).count() == few.count()


def test_a_hilbert_curve_moves_one_step_at_a_time():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    # Points of a grid that spans the curve's cells evenly.
    order = np.argsort(vector_codes.hilbert_keys(grid * ((1 << 16) - 1) // 7 * 7), kind="stable")
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()
