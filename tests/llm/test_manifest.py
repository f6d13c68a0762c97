"""Merkle manifest against a plain version built with hashlib. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cardflow.llm import manifest
from cardflow.llm.manifest import dataset_manifest, folded_root, proof_digest, row_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """(root, siblings of each node) of a list of digests."""
    paths, owner = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(owner):
            low = at // 8 * 8
            paths[i] += [nodes[j] for j in range(low, min(low + 8, len(nodes))) if j != at]
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        owner = [at // 8 for at in owner]
    return nodes[0], paths


def plain_manifest(rows):
    """{leaf: (subroot, root, digest of the proof)} for rows (id, text, lang)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    return sorted((leaf, subroot, root, digest("".join(path + top)))
                  for g, (subroot, paths), top in zip(names, trees, tops)
                  for (*_, leaf), path in zip(sorted(groups[g]), paths))


def made(spark, rows):
    frame = spark.createDataFrame(rows, "id long, text string, lang string")
    leaf = row_digest(F.col("id"), F.col("text"), F.col("lang"))
    return dataset_manifest(frame.withColumns({"digest": leaf, "root_note": F.lit("x")}), "lang", "id")


@pytest.mark.parametrize("window", [manifest.WINDOW, 8])
def test_manifest_matches_a_plain_version(spark, monkeypatch, window):
    monkeypatch.setattr(manifest, "WINDOW", window)
    rows = [(i * 7 % 601, f"Text {i} é", "en") for i in range(601)] + [(i, None, "de") for i in range(64)]
    rows += [(i, "", f"x{i % 9}") for i in range(20)] + [(1, "alone", ""), (2, "ä", None), (None, "no id", None), (5, "z", "ß")]
    rows += [(3, "same", "fr")] * 10
    found = made(spark, rows)
    result = found.select("digest", "subroot", "root", proof_digest(F.col("path")), folded_root(F.col("path"), F.col("digest")).alias("again"),
                          folded_root(F.col("path"), F.sha2(F.lit("other"), 256)).alias("other")).collect()
    assert sorted(tuple(r)[:4] for r in result) == plain_manifest(rows)
    assert all(r.again == r.root != r.other for r in result)


def test_lone_rows_and_empty_tables(spark):
    row = made(spark, [(1, "x", "en")]).first()
    assert row.digest == row.subroot == row.root and row.path == []
    assert made(spark, [(1, "x", "en")]).where("false").count() == 0
    assert dataset_manifest(spark.createDataFrame([], "id long, lang string, digest string"), "lang", "id").count() == 0
