"""Vector codes against plain Lloyd rounds in memory."""

from hashlib import sha256

import numpy as np
import pytest

from heliotel.llm import vector_codes
from heliotel.session import shared_dir

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows):
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(np.int64)
    width, codes, errors, books = x.shape[1] // 4, [], 0, []
    for k in range(4):
        part = x[:, k * width:(k + 1) * width]
        book = part[:256].copy()
        for step in range(5):
            far = ((part[:, None] - book) ** 2).sum(2)
            at = far.argmin(1)
            for entry in set(at) if step < 4 else ():
                book[entry] = part[at == entry].sum(0) // (at == entry).sum()
        codes, errors, books = codes + [at], errors + far.min(1), books + [book]
    return [bytes(c).hex() for c in np.stack(codes, 1).astype(np.uint8)], errors.tolist(), sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()


@pytest.mark.parametrize("n, scale, owner_rows", [(700, 1, 40), (40, 1, 50_000), (300, 3000, 50_000), (300, 250_000, 100)])
def test_codes_equal_plain_rounds(spark, n, scale, owner_rows, monkeypatch):
    monkeypatch.setattr(vector_codes, "OWNER_ROWS", owner_rows)
    shared_dir(spark)
    draw = np.random.default_rng(3)
    x = draw.normal(0, 0.2, (n, 12)).clip(-1, 1) * scale
    x[n // 2:n // 2 + n // 3] = x[1]  # many equal vectors
    rows = [(k * 3 - 50, x[k].astype(np.float32).tolist(), [1, 2, None][k % 3], "own") for k in range(n)]
    odd = [(-99, None, 1, ""), (-98, [], 1, ""), (-97, [1.0] * 11 + [None], 1, ""), (-96, [float("nan")] + [0.0] * 11, 1, ""), (-95, [float("inf")] * 12, None, "")]
    got = {r["vec_id"]: r for r in vector_codes.code_report(spark.createDataFrame(rows[::-1] + odd, SCHEMA)).collect()}
    codes, errors, books = plain_codes(rows)
    assert [(got[r[0]]["code"], got[r[0]]["error"]) for r in rows] == list(zip(codes, errors)) and len(got) == n
    assert {r["codebooks_sha256"] for r in got.values()} == {books}
    assert {r["label_error"] for r in got.values()} == {sum(e for r, e in zip(rows, errors) if r[2] == label) for label in (1, 2, None)}


def test_repeated_vectors_and_none(spark):
    shared_dir(spark)
    rows = spark.createDataFrame([(1, [0.5] * 4, 1, "")] * 3 + [(None, [0.25] * 4, 1, ""), (2, [0.5] * 8, 1, "")], SCHEMA)
    got = vector_codes.code_report(rows).collect()
    assert len(got) == 4 and {r["error"] for r in got} == {0}  # the vector of another length has no code
    assert vector_codes.code_report(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.code_report(spark.createDataFrame([(1, [1.0] * 5, 1, "")], SCHEMA))
