"""The trie of conversation beginnings against plain Python; all turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

from safeplay.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, tokens string"


def built(spark, conversations, more=None):
    rows = [(c, n, role, text, "x", "y") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    return trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), more)


def expected(conversations):
    """All nodes, and (id, name of the node where it ends)."""
    members = defaultdict(list)
    clean = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in conversations.items()}
    for c, turns in clean.items():
        for n in range(len(turns) + 1):
            members[turns[:n]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, of in members.items():
        own = (len(of) - 1) * len(node[-1][1].split()) if node else 0
        for n in range(len(node) + 1):
            leaves[node[:n]] += not children[node]
            saved[node[:n]] += own
    nodes = {(min(of), len(node), min(members[node[:-1]]) if node else None, len(of), children[node], leaves[node], saved[node])
             for node, of in members.items()}
    return nodes, {(c, min(members[turns]), len(turns)) for c, turns in clean.items()}


def test_totals_match_plain_python_over_several_bands(spark, monkeypatch):
    monkeypatch.setattr(trie, "LEAST_HEIGHT", 3)
    rng = random.Random(3)
    side = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["yes", "no no", "", None]))
    common = [side() for _ in range(70)]
    conversations = {c: common[:rng.choice([0, 1, 3, 4, 8, 9, 40])] + [side() for _ in range(rng.randint(0, 4))]
                     for c in range(-5, 200)}
    conversations |= {900: common, 901: common, 902: [], 903: [("a", "bc")], 904: [("ab", "c")]}
    ids = spark.createDataFrame([(c,) for c in [*conversations, 902, None]], "conv_id long")
    got = built(spark, conversations, ids)
    nodes, ends = expected(conversations)
    rows = got.nodes.collect()
    assert len(rows) == len(nodes) and {tuple(r) for r in rows} == nodes
    assert sorted(tuple(r) for r in got.ends.collect()) == sorted(ends)


def test_end_digests_cross_blocks(spark):
    ids = [5, -3, 70_000, 65_535, 65_536, 200_000, 12]
    turns = {c: [("user", "same")] for c in ids} | {1: [("user", "other")]}
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in trie.end_digests(built(spark, turns).ends).collect()}
    sha = lambda of: hashlib.sha256(",".join(map(str, sorted(of))).encode()).hexdigest()
    assert digests == {(-3, 1): sha(ids), (1, 1): sha([1])}


def test_rows_without_turn_number_or_conversation(spark):
    rows = [(1, None, "user", "first", "", ""), (1, 0, "user", "second", "", ""), (2, 5, "user", "first", "", ""),
            (2, 5, "user", "first", "", ""), (None, 0, "user", "nobody", "", "")]
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in got.nodes.collect()} == {
        (1, 0, None, 2, 1, 2, 1), (1, 1, 1, 2, 2, 2, 1), (1, 2, 1, 1, 0, 1, 0), (2, 2, 1, 1, 0, 1, 0)}
    empty = trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert empty.nodes.count() == 0 and empty.ends.count() == 0
