"""Manifests against a plain tree of hashes; all rows are made up."""

import hashlib

from pyspark.sql import functions as F

from safeplay.llm.merkle_manifest import build_manifest, row_digest, verified

SCHEMA = "doc_id long, source string, text string, place int, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(nodes):
    """The top of a tree, and the siblings that each node passes on its way."""
    at, proofs = list(range(len(nodes))), ["" for _ in nodes]
    while len(nodes) > 1:
        for n, i in enumerate(at):
            run = i - i % 3
            proofs[n] += "".join(nodes[run:i] + nodes[i + 1:run + 3])
        nodes, at = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], proofs


def expected(rows):
    """Sorted (id, leaf, subroot, proof) of all rows, and the root."""
    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in groups]
    trees = [climb([leaf(r) for r in of]) for of in members]
    root, above = climb([top for top, _ in trees])
    return sorted((str(r[0]), leaf(r), top, proof + up) for of, (top, proofs), up in zip(members, trees, above)
                  for r, proof in zip(of, proofs)), root


def test_proofs_match_a_plain_tree(spark):
    rows = [(n, "big", f"text {n}\n", 1, "x") for n in range(1500)]
    rows += [(n, s, "é\n", 1, "x") for s, size in (("a", 1), ("b", 3), ("c", 4), ("é", 10), ("", 2)) for n in range(size)]
    rows += [(None, "a", None, 1, "x"), (None, None, "x", 1, "x"), (7, "é", "other", 1, "x"), (7, "é", "other", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    now = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    manifest = build_manifest(docs, row_digest("doc_id", "source", "text"), row_digest("doc_id", "source", now))
    got = verified(manifest).collect()
    want, root = expected(rows)
    assert manifest.root == root
    assert sorted((str(r.id), r.leaf, r.subroot, r.proof) for r in got) == want
    altered = sum(1 for r in rows if r[0] is not None and r[0] % 2 == 0 and "\n" in r[2])
    assert sum(not r.verified for r in got) == altered > 700
    assert all(r.verified == (r.folded_root == root) for r in got)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    docs = spark.createDataFrame([(1, "a", "x", 1, "x")], SCHEMA)
    digest = row_digest("doc_id", "source", "text")
    manifest = build_manifest(docs, digest)
    row = verified(manifest).first()
    assert (row.folded_root, row.proof, row.verified) == (leaf((1, "a", "x")), "", True)
    empty = build_manifest(docs.where("false"), digest)
    assert empty.root is None and verified(empty).count() == 0
