import math

import numpy as np
import pytest

from enrichkit.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x int, block string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "b", 2) for i, v in vectors], SCHEMA)


def check(df, vectors, components):
    """Compare with eigenvectors that numpy finds for the distinct vectors."""
    valid = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in vectors
             if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.unique([x for _, x in valid], axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    rows = df.collect()
    assert len(rows) == len(valid) * components
    expected = sorted(((i is None, i, c + 1), int(((n * x - sums) ** 2).sum()), (x - sums / n) @ axes[:, c] / np.sqrt(values[c]), c)
                      for i, x in valid for c in range(components))
    found = sorted(rows, key=lambda r: (r.vec_id is None, r.vec_id, r.component, int(r.deviation)))
    expected = sorted(expected, key=lambda e: (e[0], e[1]))
    sign = {}
    for row, (_, deviation, whitened, c) in zip(found, expected):
        assert (row.n, int(row.deviation)) == (n, deviation)
        sign.setdefault(c, math.copysign(1, row.whitened * whitened) if abs(whitened) > 1e-3 else None)
        if sign[c] is not None:
            assert row.whitened == pytest.approx(sign[c] * whitened, abs=1e-6)
        else:
            sign.pop(c)
        assert row.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9


def test_equals_numpy_over_many_blocks(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, (draw.normal(size=6) * [3, 2, 1, 0.5, 0.2, 0.1]).tolist()) for i in range(400)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(50)] + [(2, vectors[2][1])]
    vectors += [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [math.nan] * 6), (2003, [1.0, math.inf, 0.0, 0.0, 0.0, 0.0])]
    check(whiten(table(spark, vectors).repartition(5), block_rows=16), vectors, 4)


def test_fewer_dimensions_than_components(spark):
    vectors = [(i, [i * 0.5, (i * i) % 7 * 0.1]) for i in range(20)]
    check(whiten(table(spark, vectors)), vectors, 2)


def test_no_variance_and_no_rows(spark):
    rows = whiten(table(spark, [(1, [0.5, 0.25]), (2, [0.5, 0.25])])).collect()
    assert sorted((r.vec_id, r.component, r.n, int(r.deviation), r.whitened, r.explained, r.identity_error) for r in rows) == [
        (i, c, 1, 0, None, None, None) for i in (1, 2) for c in (1, 2)
    ]
    assert whiten(table(spark, [(1, None), (2, [])])).count() == 0
    assert whiten(table(spark, [])).count() == 0


def test_lengths_must_agree(spark):
    with pytest.raises(ValueError, match="2 to 3 entries"):
        whiten(table(spark, [(1, [0.5, 0.25]), (2, [0.5, 0.25, 1.0])]))
