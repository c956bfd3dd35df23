"""Conversation repair, the trie of shared turns and language identification, on small made-up rows."""

from __future__ import annotations

import hashlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import conversation_repair as repair
from ledgerline.llm import language_id, prefix_trie, radix_tree

TURNS = "conv_id long, turn long, role string, text string, id string, row int"


def turns(spark, rows):
    """Made-up turns, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)


def sound(roles: str) -> bool:
    pairs = roles.removeprefix("s")
    return roles == "" or bool(pairs) and pairs == "ua" * (len(pairs) // 2)


def every_repair(rows):
    """``(cost, audit)`` of every repair with up to two inserts in a row."""
    inserts = [c for n in range(3) for c in product("ua", repeat=n)]
    def extend(at, roles, cost, audit):
        for added in inserts:
            now, spent, edits = roles + "".join(added), cost + 2 * len(added), audit + "I" * len(added)
            if at == len(rows):
                if sound(now):
                    yield spent, edits
                continue
            initial, fault = rows[at]
            yield from extend(at + 1, now, spent + 3, edits + "D")
            if fault in (repair.SOUND, repair.TRUNCATED):
                spent += fault == repair.TRUNCATED
                yield from extend(at + 1, now + initial, spent, edits + "K")
                for role in "ua":
                    yield from extend(at + 1, now + role, spent + 2, edits + "R")
    return extend(0, "", 0, "")


def test_repairs_are_the_cheapest_of_all():
    random = np.random.default_rng(5)
    for n in (0, 1, 2, 3, 3, 3, 3, 3):
        for _ in range(12):
            rows = [(str(random.choice(list("suax"))), int(random.choice([0, 0, 1, 2, 3]))) for _ in range(n)]
            assert repair.cheapest_edits(rows) == min(every_repair(rows)), rows


def test_a_very_long_conversation_is_repaired():
    cost, audit = repair.cheapest_edits([("u", repair.SOUND), ("u", repair.TRUNCATED)] * 20_000)
    assert cost == 20_000 * 3 and audit == "KR" * 20_000


def test_repair_reports_and_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 4, "user", "Hi."), (1, 5, "assistant", "Well"),
        (2, None, None, None), (2, 3, "user", " \n"),
        (3, 0, "user", "Why?"), (3, 1, "assistant", "So."),
        (None, 0, "assistant", "No one asked!"),
    ]
    table = turns(spark, rows)
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: r for r in repair.repair_report(table, ids).collect()}

    def line(i):
        return tuple(got[i][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    nothing = hashlib.sha256(b"").hexdigest()
    assert line(1) == (2, 0, 1, 1, 1, 4, "KKDK")
    assert got[1].repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:Hi.\nassistant:Well").hexdigest()
    assert line(2) == (0, 2, 0, 0, 1, 6, "DD") and got[2].repaired_sha256 == nothing
    assert line(3) == (0, 0, 0, 0, 0, 0, "KK")
    assert line(4) == (0, 0, 0, 0, 0, 0, "") and got[4].repaired_sha256 == nothing
    assert line(None) == (0, 0, 0, 0, 0, 2, "IK") and len(got) == 5
    repaired = repair.repaired_turns(table).where("conv_id IS NULL").orderBy("turn").collect()
    assert [(r.edit, r.role, r.text) for r in repaired] == [("I", "user", ""), ("K", "assistant", "No one asked!")]
    assert repair.repair_report(table.limit(0)).count() == repair.repaired_turns(table.limit(0)).count() == 0


@pytest.mark.parametrize("width", [3, 16, 17, 48, 49, 256])
def test_radix_nodes_keep_their_children_as_they_grow(width):
    root = radix_tree.Node(b"")
    keys = [bytes([7, b]) + tail for b in np.random.default_rng(width).permutation(width).tolist()
            for tail in (b"", b"ab", b"ac")]
    for i, key in enumerate([*keys, b""]):
        radix_tree.insert(root, key, i)
    found = {}
    for node, start, end in radix_tree.bottom_up(root):
        if node.value is not None:
            found[node.value] = end
    assert found == {i: len(key) for i, key in enumerate([*keys, b""])}
    assert len(root.child(7).places) >= width and root.child(8) is None


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for i, path in sorted(conversations.items()):
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(i)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        out.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children), len(leaves),
                    saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("tree_keys", [1, 3, 1000])
def test_trie_equals_brute_force_however_it_is_cut(spark, tree_keys):
    random = np.random.default_rng(3)
    said = [("user", "a"), ("user", "é"), ("assistant", "a"), ("", "")]
    conversations = {-3: [], 70_000: [], 5: [said[0]] * 30}
    conversations |= {int(i): [said[k] for k in random.integers(0, 4, random.integers(0, 6))] for i in range(10, 90)}
    conversations |= {100_000 * i: [said[0], said[1]] for i in range(2, 40)}
    rows = [(i, None if t == 0 else t, r or None, x or None) for i, path in conversations.items()
            for t, (r, x) in enumerate(path)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        got = prefix_trie.prefix_trie(turns(spark, rows), ids, tree_keys=tree_keys).collect()
    finally:
        spark.conf.set(coalesce, before)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted((tuple(r[c] for c in columns) for r in got), key=str) == brute_trie(conversations)
    assert prefix_trie.prefix_trie(turns(spark, rows).limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    """Made-up texts of two invented languages, one with accents."""
    random = np.random.default_rng(4)
    syllables = {"aa": "ta ro mi ku sen dal".split(), "bb": "é ñu zö gra pli ost".split()}

    def text(lang, n):
        return " ".join("".join(random.choice(syllables[lang], 3)) for _ in range(n))

    rows = [(i, text(lang, 40), lang, 1) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(200, None, "aa", 1), (201, "12 !?", "bb", 1), (202, text("bb", 40_000), None, 1), (203, "", "aa", 1),
             (None, text("aa", 9), "aa", 1), (7, text("bb", 2), None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = language_id.identify_languages(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    want = {(i, "und" if i in (200, 201, 203) else lang or "bb") for i, _, lang, _ in rows}
    assert {(r.doc_id, r.lang_pred) for r in got} == want
    assert language_id.identify_languages(docs.limit(0), F.lit(True)).count() == 0
    blind = language_id.identify_languages(docs, F.lit(False)).collect()
    assert {(r.lang_pred, r.score) for r in blind} == {("und", 0.0)}
