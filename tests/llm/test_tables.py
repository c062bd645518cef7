"""Repeated lines, whitening and manifests against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import math
from itertools import groupby

import numpy as np
import pytest

from postlens.llm import jobs, manifest, repeated_lines, whitening

BLANKS = " \t\n\x0b\f\r"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def plainly_kept(rows: list[tuple], least: int = 3) -> list[tuple]:
    holders: dict[str, set] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(lower(line.strip(BLANKS)), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        keys = [lower(line.strip(BLANKS)) for line in lines]
        last = lambda k: max((d for d in holders[k] if d is not None), default=None)
        kept = [t for t, k in zip(lines, keys) if len(k) < 20 or len(holders[k]) < least or last(k) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def by_text(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def test_repeated_lines_match_a_count_in_memory(spark):
    notice, menu = "All rights reserved by the made-up press.", "\tHome | News | Contact | Imprint  "
    rows = [
        (1, f"{notice}\nfirst\n{menu}\n{menu}"), (2, f"{notice.upper()} \r\nsecond"), (3, f"\n{menu}\n{notice}\nthird\n"),
        (4, notice), (5, menu), (6, None), (7, ""), (8, "\n\n"), (9, "short\nÄÖÜ " + "ß" * 18), (10, "äöü " + "ß" * 18), (11, "ÄÖÜ " + "ß" * 18),
        (4, notice), (4, "another text of the same number\n" + notice), (None, f"{notice}\nwithout a number"), (None, None), (12, "x " * 30),
    ] + [(k, f"{menu}\n{k}\n {menu}") for k in range(20, 60)]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, version string, n_lines int")
    got = repeated_lines.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert by_text(map(tuple, got.collect())) == by_text(plainly_kept(rows))
    assert repeated_lines.drop_repeated_lines(docs.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repeated_lines_of_the_corpus(spark, data_root, folder):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = [(d, n, dropped, sha(text)) for d, text, n, dropped in plainly_kept(rows)]
    assert sum(w[2] for w in want) > 0
    assert by_text(map(tuple, jobs.texts_without_repeated_lines(spark, f"{data_root}/{folder}").collect())) == by_text(want)


def in_threes(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes`` and what stands beside each node's way there."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = range(k // 3 * 3, min(k // 3 * 3 + 3, len(nodes)))
            beside[leaf] += [nodes[j] for j in run if j != k]
        nodes, at = [sha(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)], [k // 3 for k in at]
    return nodes[0], beside


def plain_proofs(leaves: list[tuple]) -> dict:
    """(group, order, leaf) to subroot, root and the nodes beside the way."""
    known = lambda v: (v is not None, v if v is not None else 0)
    groups = [(g, list(rows)) for g, rows in groupby(sorted(leaves, key=lambda r: (r[0] is not None, (r[0] or "").encode(), known(r[1]), r[2])), lambda r: r[0])]
    trees = [in_threes([r[2] for r in rows]) for _, rows in groups]
    root, tops = in_threes([subroot for subroot, _ in trees])
    return {row: (subroot, root, own + above) for (_, rows), (subroot, beside), above in zip(groups, trees, tops) for row, own in zip(rows, beside)}


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_match_a_tree_in_memory(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", manifest.ARITY**levels)
    sizes = {None: 4, "": 1, "a": 28, "B": 9, "é": 2, "z": 3, "y": 10}
    leaves = [(g, k if k else None, sha(repr((g, k)))) for g, n in sizes.items() for k in range(n)]
    table = spark.createDataFrame(leaves, "tree string, place long, leaf string").repartition(5)
    got = manifest.prove(table, "tree", ["place"]).withColumn("folded", manifest.folded(manifest.F.col("row.leaf"), manifest.F.col("path"))).collect()
    want = plain_proofs(leaves)
    assert len(got) == len(leaves)
    for r in got:
        subroot, root, beside = want[tuple(r.row)]
        assert (r.subroot, r.root, r.folded) == (subroot, root, root)
        assert "".join(s.left + s.right for s in r.path) == "".join(beside)
    assert manifest.prove(table.where("false"), "tree", ["place"]).count() == 0


def test_equal_rows_are_leaves_of_their_own(spark):
    table = spark.createDataFrame([("a", 1, sha("x"))] * 5, "tree string, place long, leaf string")
    got = manifest.prove(table, "tree", ["place"]).collect()
    assert len(got) == 5 and {r.root for r in got} == {in_threes([sha("x")] * 5)[0]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_manifest_of_the_corpus(spark, data_root, folder):
    from zlib import crc32

    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    item = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha(*map(item, (*r[:4], text)))
    proofs = plain_proofs([(r.source, r.doc_id, leaf(r, r.text)) for r in rows])
    got = {(r.doc_id, r.leaf): r for r in jobs.checked_manifest(spark, f"{data_root}/{folder}").collect()}
    failed = 0
    for r in rows:
        subroot, root, beside = proofs[r.source, r.doc_id, leaf(r, r.text)]
        g = got[r.doc_id, leaf(r, r.text)]
        altered = r.text and "\n" in r.text and crc32(str(r.doc_id).encode()) % 2 == 0
        assert (g.subroot, g.root, g.proof_sha256, g.verified) == (subroot, root, sha(*beside), not altered)
        assert (g.folded_root == root) == g.verified
        failed += not g.verified
    assert failed


def plain_whitening(vectors: list) -> dict:
    kept = {i: np.floor(64 * np.array(v, np.float64)).astype(np.int64) + 1_000_000 for i, v in vectors if v and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.array(sorted(set(map(tuple, kept.values()))))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, units = np.linalg.eigh(centred.T @ centred / n)
    return {i: (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums)), (x - sums / n) @ units[:, ::-1] / np.sqrt(np.abs(values[::-1])), values[::-1] / values.sum()) for i, x in kept.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whitening_matches_doubles_up_to_sign(spark, data_root, folder):
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()]
    want = plain_whitening(vectors)
    got = jobs.whitened_embeddings(spark, f"{data_root}/{folder}").toPandas()
    assert len(got) == 16 * len(want) and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    for component, rows in got.groupby("component"):
        there = np.array([want[i][2][component - 1] for i in rows.vec_id])
        sign = np.sign(there @ rows.whitened)
        assert np.allclose(rows.whitened * sign, there, atol=1e-7)
        assert np.allclose(rows.explained, [want[i][3][component - 1] for i in rows.vec_id], rtol=1e-9)
    assert all((r.n, r.deviation) == want[r.vec_id][:2] for r in got.itertuples())


def test_odd_vectors_and_repeated_variances(spark):
    # The four corners of a square and its centre vary alike in two entries; the third entry never varies.
    square = [[float(a), float(b), 7.0] for a in (-1, 1) for b in (-1, 1)] + [[0.0, 0.0, 7.0]]
    bad = [None, [], [1.0, None, 7.0], [1.0, float("nan"), 7.0], [float("inf"), 0.0, 7.0], [1e300, 0.0, 7.0], [1.0, 2.0]]
    rows = [(k, v, "x") for k, v in enumerate(square * 20 + bad)] + [(None, square[0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    got = whitening.whiten(table).toPandas()
    assert len(got) == 2 * 101 and set(got.n) == {5} and set(got.explained) == {0.5} and got.identity_error[0] < 1e-12
    assert np.allclose((got.whitened**2).groupby(got.vec_id).sum()[[0, 4]], [2.5, 0])
    for few in (table.where("false"), table.where("vec_id = 0"), table.where("vec_id >= 100")):
        assert whitening.whiten(few).count() == 0


def test_sums_and_polynomials_are_exact(spark):
    draw = np.random.default_rng(3)
    for size in (10, 2**25, 2**61):
        x = draw.integers(-size, size, (50, 4))
        assert (whitening.exact_scatter(x) == x.T.astype(object) @ x.astype(object)).all()
    # Roots 0, 3, 3 and 10**12, of which two differ from none.
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = turn.T @ np.diag([0, 3, 3, 10**12]).astype(object) @ turn
    poly = whitening.characteristic_polynomial(spark, matrix)
    assert poly == [1, -(24 + 4 * 10**12), 144 + 96 * 10**12, -576 * 10**12, 0]
    roots, bits = whitening.largest_roots(poly, 4)
    assert [round(r / 2**bits, 9) for r in roots] == [4 * 10**12, 12, 12]
