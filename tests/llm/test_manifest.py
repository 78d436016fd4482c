"""Proofs of a tree over rows against a plain version that builds every tree in memory."""

from __future__ import annotations

from hashlib import sha256

from salesmart.llm.manifest import copy_path, row_digest, verified_rows


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over the nodes, and for each of them the other members of its runs up to the root."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            start = place - place % 16
            proofs[k].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 16])))
            at[k] = place // 16
        nodes = [digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return (nodes[0] if nodes else None), proofs


def plain_proofs(rows: list[tuple]) -> list[tuple]:
    """doc_id, leaf, subroot, root, proof hash, folded root and verdict of rows (source, doc_id, leaf, received)."""
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for s in sources]
    trees = [climb([r[2] for r in g]) for g in groups]
    root, tops = climb([t[0] for t in trees])
    out = []
    for group, (subroot, proofs), top in zip(groups, trees, tops):
        for (_, doc_id, leaf, received), proof in zip(group, proofs):
            folded = received or leaf
            for before, after in proof + top:
                folded = digest(before + folded + after)
            out.append((doc_id, leaf, subroot, root, digest("".join(a + b for a, b in proof + top)), folded, folded == root))
    return out


def check(spark, rows: list[tuple]) -> None:
    table = spark.createDataFrame([(*r, 1) for r in rows], "source string, doc_id long, leaf string, received string, place int")
    got = verified_rows(table)
    key = str
    assert sorted((tuple(r)[:7] for r in got.collect()), key=key) == sorted(plain_proofs(rows), key=key)


def test_proofs_of_trees_of_many_sizes(spark):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "Z": 257, "é": 4097, **{f"s{k}": 1 for k in range(20)}}
    rows = [
        (source, k, digest(f"{source}{k}"), None if k % 3 else digest(f"{source}{k // 2 * 2}"))
        for source, size in sizes.items() for k in range(size)
    ]
    check(spark, rows)


def test_odd_rows(spark):
    check(spark, [("a", 1, digest("x"), digest("y"))])
    check(spark, [("a", None, digest("x"), None), ("a", 2, digest("x"), None), ("a", 2, digest("x"), None), ("a", 2, digest("w"), None)])
    empty = spark.createDataFrame([], "source string, doc_id long, leaf string, received string")
    assert verified_rows(empty).count() == 0


def test_a_version_keeps_all_nodes_but_the_rows_ancestors(spark):
    rows = [("a", k, digest(str(k)), digest("altered") if k == 40 else digest(str(k))) for k in range(300)]
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, received string")
    got = {r.doc_id: r for r in verified_rows(table).collect()}
    assert all(r.verified and not r.copied for k, r in got.items() if k != 40)
    leaves = [r[2] for r in rows]
    leaves[40] = digest("altered")
    root, _ = climb(leaves)
    assert not got[40].verified and len(got[40].copied) == 3 and got[40].copied[-1] == got[40].folded_root == root
    assert copy_path(digest("x"), []) == []


def test_digests_tell_nulls_and_bounds_apart(spark):
    table = spark.createDataFrame([(1, None, "é"), (None, "-", ""), (1, "", "a")], "a long, b string, c string")
    got = [r[0] for r in table.select(row_digest(table.a, table.b, table.c)).collect()]
    assert got == [digest("1:1-2:é"), digest("-1:-0:"), digest("1:10:1:a")]
