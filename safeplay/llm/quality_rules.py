"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document and leaves one bit in
``failures``, beside the measurements it used.  Which rules reject a document is
up to a policy, a named list of rules: applying another policy, or asking what
each rule of a policy costs, reads the stored bits and never a text again.

Everything is DataFrame functions, and only the bits are ever aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: When a document fails each rule.  A rule's bit is its place in this list, so new rules go last.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
}

#: Rules that reject a document, by version.  Scripts without spaces have long "words", hence no word length.
POLICIES = {
    1: ["few_words", "repeated_words"],
    2: ["few_words", "repeated_words", "repeated_lines", "many_symbols"],
}

PASSAGE = 5  # words

_SPACE = r"[\x20\x09-\x0D]+"


def _passages() -> Column:
    """The hash of each five consecutive ``hashes``."""
    starts = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (PASSAGE - 1), F.lit(0)))
    return F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get("hashes", i + k) for k in range(1, PASSAGE))))


def _covered() -> Column:
    """Words inside the passages of ``sorted`` (hash and place, in that order) that occur more than once."""
    repeated = F.filter("sorted", lambda p, i: p["hash"].eqNullSafe(F.get("sorted", i - 1)["hash"])
                        | p["hash"].eqNullSafe(F.get("sorted", i + 1)["hash"]))
    places = F.array_sort(F.transform(repeated, lambda p: p["at"]))
    none = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(places, none, lambda so_far, at: F.struct(
        (so_far["total"] + at + PASSAGE - F.greatest(at, so_far["reach"])).alias("total"),
        (at + PASSAGE).alias("reach")), lambda so_far: so_far["total"])


def measured(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Sizes and repetitions of each text, one row per row of ``docs``.

    Words are what ASCII white space separates.  ``word_chars`` counts their
    characters, ``n_symbols`` those of ``#*$%&|<>``, ``n_lines`` the lines that
    hold a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words in passages of five that the text holds more
    than once.  A null or empty text has none of them.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    d = docs.select(F.col(id).alias("id"), F.array_remove(F.split(text, _SPACE), "").alias("words"),
                    lines.alias("lines"), F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"))
    d = d.select("id", "n_symbols", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
                 F.size("lines").alias("n_lines"), F.size(F.array_distinct("lines")).alias("n_distinct"),
                 F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    d = d.withColumn("passages", _passages())
    # Most texts repeat nothing, and only the others need their passages sorted.
    placed = F.transform("passages", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    d = d.withColumn("sorted", F.when(F.size(F.array_distinct("passages")) < F.size("passages"), F.array_sort(placed)))
    number = lambda c, name: c.cast("long").alias(name)
    return d.select(F.col("id").alias(id), *(number(F.col(c), c) for c in ("n_words", "word_chars", "n_symbols", "n_lines")),
                    number(F.col("n_lines") - F.col("n_distinct"), "n_dup_lines"),
                    number(F.coalesce(_covered(), F.lit(0)), "n_repeat_words"))


def bits(rules: list[str]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def rule_ledger(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, all measurements and ``failures``, a bit for each failed rule.

    Ids may repeat or be null, and other columns are ignored.  A null, empty or
    wordless text fails ``few_words`` alone.
    """
    failed = F.lit(0).cast("long")
    for rule, condition in RULES.items():
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(bits([rule]))).otherwise(F.lit(0)).cast("long"))
    return measured(docs, id, text).withColumn("failures", failed)


def passes(rules: list[str]) -> Column:
    """Whether a row of a ledger fails none of ``rules``."""
    return F.col("failures").bitwiseAND(F.lit(bits(rules)).cast("long")) == 0


def ablations(ledger: DataFrame, rules: list[str]) -> DataFrame:
    """What each of ``rules`` does among them: (rule, n_failed, n_only), where ``n_only`` counts
    the documents that would stay if this rule were dropped.

    Documents are first counted by their bits, so that only one row for each
    combination of failures leaves a task.
    """
    asked = F.lit(bits(rules)).cast("long")
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(asked).alias("bits")).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(bits([r])).cast("long").alias("bit")) for r in rules)))
    return (patterns.select("bits", "n", each.alias("of")).groupBy("of.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("of.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("of.bit"), F.col("n")).otherwise(0)).alias("n_only")))
