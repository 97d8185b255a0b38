"""The manifest against a plain tree over sorted rows."""

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from snaplink.llm import merkle_manifest as mm
from snaplink.llm.jobs import manifest_job


def row_hash(*values):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def node_hash(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([node_hash(levels[-1][i: i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        first = at // 3 * 3
        found.append((level[first:at], level[at + 1: first + 3]))
        at //= 3
    return found


def plain_manifest(rows):
    """Rows of group, key, node, claim with subroot, root, proof and folded root."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees[name] = tree([r[2] for r in groups[name]])
    top = tree([trees[name][-1][0] for name in names])
    for g, name in enumerate(names):
        for i, (_, key, node, claim) in enumerate(groups[name]):
            path = siblings(trees[name], i) + siblings(top, g)
            folded = claim
            for left, right in path:
                folded = node_hash([*left, folded, *right])
            proof = node_hash([x for left, right in path for x in left + right])
            yield name, key, node, trees[name][-1][0], top[-1][0], proof, folded


def check(spark, rows):
    got = mm.manifest(spark.createDataFrame(rows, "group string, key bigint, node string, claim string"))
    columns = ["group", "key", "node", "subroot", "root", "proof", "folded"]
    assert sorted(map(repr, map(tuple, got.select(columns).collect()))) == sorted(map(repr, plain_manifest(rows)))


def leaf(group, key, text="", claim=None):
    return group, key, row_hash(text, key), claim or row_hash(text, key)


def test_dense_sparse_and_negative_keys(spark):
    draw = random.Random(4)
    rows = [leaf("dense", i) for i in range(2300)] + [leaf("é", draw.randrange(-2 ** 63, 2 ** 63), claim="0" * 64) for _ in range(40)]
    rows += [leaf(None, k) for k in (-2 ** 63, 2 ** 63 - 1, 0, -1, 63, 64)] + [leaf("", 7)] + [leaf(f"s{i}", i) for i in range(9)]
    draw.shuffle(rows)
    check(spark, rows)


def test_repeated_and_missing_keys(spark):
    rows = [leaf("a", k) for k in (1, 2, 2, 2, 3, 64, 65, None, None)] + [leaf("a", 2, "other"), leaf("a", None, "x"), leaf("b", None)]
    check(spark, rows * 2)


@pytest.mark.parametrize("n", [1, 2, 3, 4, mm.WIDTH, mm.WIDTH + 1])
def test_sizes_at_the_edges(spark, n):
    check(spark, [leaf("only", i) for i in range(n)])


def test_no_rows(spark):
    empty = spark.createDataFrame([], "group string, key bigint, node string, claim string")
    assert mm.manifest(empty).count() == 0


def test_job_finds_the_changed_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    rows = []
    for d in docs:
        changed = d["text"] and zlib.crc32(str(d["doc_id"]).encode()) % 2 == 0
        text = d["text"].replace("\n", "") if changed else d["text"]
        rows.append((d["source"], d["doc_id"], row_hash(*d), row_hash(*d[:4], text)))
    want = [(key, node, subroot, root, proof, folded, folded == root) for _, key, node, subroot, root, proof, folded in plain_manifest(rows)]
    got = manifest_job(spark, odd_dir)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert 0 < sum(not w[-1] for w in want) < len(want)
