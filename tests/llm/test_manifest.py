"""The manifest against trees built by plain recursion, on small invented rows."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from backlogkit.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, leaf string"


def plain_digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return plain_digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def plain_tree(nodes):
    """The root over ``nodes``, and per node its (siblings before, siblings after) on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for path, i in zip(paths, at):
            path.append(("".join(runs[i // 8][:i % 8]), "".join(runs[i // 8][i % 8 + 1:])))
        at = [i // 8 for i in at]
        nodes = [plain_digest(*run) for run in runs]
    return nodes[0], paths


def plain_audit(rows, received):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = {n: plain_tree([plain_leaf(r) for r in trees[n]]) for n in names}
    root, tops = plain_tree([built[n][0] for n in names])
    for name, top in zip(names, tops):
        subroot, paths = built[name]
        for row, path in zip(trees[name], paths):
            end = received(row)
            for before, after in path + top:
                end = plain_digest(before, end, after)
            yield (row[0], plain_leaf(row), subroot, root, plain_digest(*[s for pair in path + top for s in pair]), end, end == root)


@pytest.mark.parametrize("levels", [1, 2, 3, 5])
def test_every_node_has_one_place_and_subtrees_stay_together(levels):
    places = [manifest.address(d, np.arange(8 ** d), levels) for d in range(levels)]
    assert sorted(np.concatenate(places).tolist()) == list(range(manifest.nodes_in(levels)))
    if levels == 5:  # a tree of three levels, each below one of two
        below = np.concatenate([[places[2][9]], places[3][72:80], places[4][576:640]])
        assert sorted(below.tolist()) == list(range(below.min(), below.min() + 73))


def test_proofs_match_plain_trees(spark):
    texts = ["Red sun", "", None, "über\nall", "ab" * 3000]
    rows = [(i * 7 % 9001, None if i % 5 else "a", ["en", "de", "en", "xx", "en"][i % 5] if i > 8 else None, i, texts[i % 5], "x", "y")
            for i in range(9001)]
    rows += [rows[0], rows[-1], (None, "s", "en", None, "no id", None, None), (1, "s", "Ünique", None, "alone", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    changed = F.when(F.col("n_chars") % 4 == 0, F.lower("text")).otherwise(F.col("text"))
    received = manifest.document_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), changed)
    found = manifest.audited(docs, received)

    def plain_received(row):
        lowered = row[4].lower() if row[4] and row[3] is not None and row[3] % 4 == 0 else row[4]
        return plain_leaf((*row[:4], lowered))

    got = [tuple(r) for r in found.collect()]
    assert sorted(got, key=str) == sorted(plain_audit(rows, plain_received), key=str)
    assert 0 < sum(not r[-1] for r in got) < len(got) / 2


def test_one_document_is_its_own_root_and_none_gives_no_rows(spark):
    docs = spark.createDataFrame([(3, "s", None, 1, "x", None, None)], DOCS)
    leaf = manifest.document_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))
    row = manifest.audited(docs, leaf).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["verified"]
    assert row["proof_sha256"] == plain_digest()
    assert manifest.audited(docs.limit(0), leaf).count() == 0
