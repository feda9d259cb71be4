"""The Merkle manifest against a plain tree in memory."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliotel.llm import manifest
from heliotel.session import shared_dir

#: Made-up rows: nulls, an empty text, a repeated row, equal ids, a long text, a column named like a result.
ROWS = ([(k, ["de", "en", None, "é"][k % 7 % 4], f"text {k}", "own") for k in range(90)]
        + [(None, "de", "no id", "own"), (5, "lone", "x" * 300_000, None), (6, None, None, ""), (7, "de", "", "own"), (7, "de", "", "own")])


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def plain_tree(leaves):
    """The root and, for each leaf, its siblings from the bottom up."""
    row, at, found = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(row) > 1:
        for k, place in enumerate(at):
            found[k] += row[place ^ 1:(place ^ 1) + 1]
            at[k] = place // 2
        row = [digest(*row[k:k + 2]) for k in range(0, len(row), 2)]
    return row[0], found


@pytest.mark.parametrize("height", [2, 3, 12])
def test_proofs_equal_a_plain_tree(spark, height, monkeypatch, tmp_path):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    shared_dir(spark)
    rows = spark.createDataFrame(ROWS, "doc_id long, lang string, text string, root string")
    fields = [F.col("doc_id"), F.col("lang"), F.col("text")]
    changed = fields[:2] + [F.when(F.col("doc_id") % 9 == 0, "other").otherwise(F.col("text"))]
    got = manifest.prove(rows, "lang", "doc_id", fields, changed, str(tmp_path / "manifest")).collect()

    langs = sorted({r[1] for r in ROWS}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted(((r[0] is not None, r[0] or 0, leaf(r), r[0]) for r in ROWS if r[1] == lang)) for lang in langs]
    trees = [plain_tree([g[2] for g in group]) for group in groups]
    root, above = plain_tree([t[0] for t in trees])
    want = [(g[3], g[2], trees[k][0], root, digest(*below, *above[k])) for k, group in enumerate(groups) for g, below in zip(group, trees[k][1])]
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    assert all(r["verified"] == (r["folded_root"] == root) == (r["doc_id"] is None or r["doc_id"] % 9 != 0) for r in got)


def test_manifest_of_no_rows(spark):
    shared_dir(spark)
    none = spark.createDataFrame([], "doc_id long, lang string")
    assert manifest.prove(none, "lang", "doc_id", [F.col("lang")], [F.col("lang")]).count() == 0


def test_nodes_of_a_subtree_lie_together():
    places = [manifest.address(6, depth, np.arange(1 << depth)) for depth in range(6)]
    assert sorted(np.concatenate(places)) == list(range(63))
    below = np.concatenate([places[3][:1], places[4][:2], places[5][:4]])  # the first subtree under the upper three levels
    assert sorted(below) == list(range(7, 14))
