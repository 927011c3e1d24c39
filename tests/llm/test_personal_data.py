"""The span model on long lists of numbers, and its divisions against all possible ones."""

import random
import tracemalloc

from safeplay.llm.personal_data import KINDS, entities, finder, personal_data, spans_by_end, trained_weights


def value_of(traits):
    weights = trained_weights()
    return max((sum(weights.get(f, 0.0) for f in traits.features(kind)), kind) for kind in KINDS)


def best_total(spans, n, at=0):
    """The highest total over every way to choose spans that don't overlap."""
    if at >= n:
        return 0.0
    return max([best_total(spans, n, at + 1), *(score + best_total(spans, n, j) for i, j, score in spans if i == at)])


def test_the_chosen_entities_are_the_likeliest_of_all_divisions():
    rng = random.Random(4)
    for _ in range(150):
        # Made-up stretches of numbers and addresses.
        stretch = "1" + "".join(rng.choices(["12", "4111", "555", "@", "ann", ".", "-", "(", ")", "+", ",", "é"], k=rng.randint(2, 11)))
        by_end = list(spans_by_end(stretch, "call"))
        spans = {(start, end): (i, j, value_of(traits)[0]) for j, (end, found) in enumerate(by_end, 1) for i, start, traits in found}
        chosen = [spans[start, end] for _, start, end in entities(stretch, "call", value_of)]
        assert all(a[1] <= b[0] for a, b in zip(chosen, chosen[1:]))
        assert abs(sum(score for *_, score in chosen) - best_total(list(spans.values()), len(by_end))) < 1e-9


def test_a_long_list_of_numbers_takes_little_memory():
    find, text = finder(trained_weights()), "call 555-123-4567 now: " + "12,45, 7," * 6_000
    find(text[:1000])
    tracemalloc.start()
    found = find(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ("likely-phone", 5, 17) in found
    assert peak < 12_000_000


def test_digits_of_other_scripts_and_unbroken_letters(spark):
    texts = ["10.1.2.\u00b2 and 10.20.30.\u0664", "x" * 300_000, "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(personal_data("text").alias("s")).collect()
    assert [[s for s in r.s if not s.kind.startswith("likely")] for r in rows] == [[], [], [], []]
