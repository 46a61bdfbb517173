"""The Merkle manifest against a tree built in memory, on small rows made up here."""

import hashlib
from collections import defaultdict

from contrail.llm.manifest import verify_received

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received_text string, size int, root string, at int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields) -> str:
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and for every node its siblings (before, after) on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append(("".join(nodes[i // 3 * 3:i]), "".join(nodes[i + 1:i // 3 * 3 + 3])))
        at = [i // 3 for i in at]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def check(spark, rows: list[tuple]) -> None:
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for members in groups.values():
        members.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
    trees = [tree([leaf(*r[:5]) for r in groups[s]]) for s in names]
    root, upper = tree([t[0] for t in trees])
    expected = []
    for name, (subroot, paths), rest in zip(names, trees, upper):
        for r, path in zip(groups[name], paths):
            folded = leaf(*r[:4], r[5])
            for before, after in path + rest:
                folded = digest(before, folded, after)
            expected.append((r[0], leaf(*r[:5]), subroot, root, digest(*(a + b for a, b in path + rest)), folded, folded == root))
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(4)
    assert sorted(map(repr, map(tuple, verify_received(docs).collect()))) == sorted(map(repr, expected))


def test_manifest_matches_a_tree_in_memory(spark):
    sizes = {"big": 100, "é": 28, "z": 27, "one": 1, None: 4, "": 2, "nine": 9}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            text = None if n % 11 == 0 else "" if n % 13 == 0 else f"text é {n}\n"
            rows.append((n * 7 % 1009, source, None if n % 5 == 0 else "en", n, text, text if n % 2 else (text or "") + "changed"))
            n += 1
    check(spark, rows)


def test_rows_that_repeat_or_lack_an_id(spark):
    check(spark, [(1, "a", "en", 1, "x", "x"), (1, "a", "en", 1, "x", "x"), (1, "a", "en", 2, "y", "z"), (None, "a", None, None, None, None)])


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    check(spark, [(5, None, None, None, None, "")])
    assert verify_received(spark.createDataFrame([], SCHEMA)).count() == 0
