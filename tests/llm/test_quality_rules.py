"""Quality measurements, policies and ablations against plain Python; all texts are made up."""

import random
import re
from collections import Counter

from safeplay.llm.quality_rules import POLICIES, RULES, ablations, bits, passes, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measure(text):
    words, seen, repeated_lines, inside = WORD.findall(text or ""), set(), 0, set()
    passages = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    for at, passage in enumerate(passages):
        if passages.count(passage) > 1:
            inside |= set(range(at, at + 5))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    for line in lines:
        repeated_lines += line in seen
        seen.add(line)
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_lines": len(lines),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")), "n_dup_lines": repeated_lines,
            "n_repeat_words": len(inside)}


def ledger(spark, texts):
    # Extra columns are named like some that the rules use inside.
    rows = [(n % 7 or None, t, "x", 5) for n, t in enumerate(texts)]
    return rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, words string, n_words long"))


def test_measurements_match_plain_python(spark):
    rng = random.Random(4)
    parts = ["a", "b", "ab", "é", "한국", " ", "  ", "\n", "\n\n", "\t", "\x0b", "\x85", "　", "#", "$|", "x\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(300)]
    texts += [" ".join(rng.choices("ab", k=40)) for _ in range(60)]
    texts += [None, "", " \n ", "a a a a a", "a a a a a a", "same line\nsame line\n same line", "w " * 30_000]
    rows = ledger(spark, texts).collect()
    expected = [{**measure(t[:600]), "n_words": 30_000, "word_chars": 30_000, "n_repeat_words": 30_000}
                if t and len(t) > 50_000 else measure(t) for t in texts]
    got = [{name: row[name] for name in expected[0]} for row in rows]
    assert Counter(map(str, got)) == Counter(map(str, expected))


def test_policies_and_ablations_read_the_bits(spark):
    rng = random.Random(5)
    clean = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(40)]
    texts = [" ".join(clean), None, "too short", "a phrase of exactly five " * 12, " ".join(w + "##" for w in clean),
             " ".join(clean[:5]) + " ## ## ##"]
    rows = ledger(spark, texts)
    failed = [[r for r in RULES if row.failures & bits([r])] for row in rows.orderBy("n_words", "failures").collect()]
    assert failed == [["few_words"], ["few_words"], ["few_words", "many_symbols"], [], ["many_symbols"],
                      ["repeated_words"]]
    assert rows.where(passes(POLICIES[1])).count() == 2
    assert rows.where(passes(POLICIES[2])).count() == 1
    effect = {r.rule: (r.n_failed, r.n_only) for r in ablations(rows, POLICIES[2]).collect()}
    assert effect == {"few_words": (3, 2), "repeated_words": (1, 1), "repeated_lines": (0, 0), "many_symbols": (2, 1)}


def test_an_empty_table_has_an_empty_ledger(spark):
    rows = ledger(spark, ["x"]).where("false")
    assert rows.count() == 0
    assert ledger(spark, []).count() == 0
