"""License notices in documents, found by an exact set-similarity join.

A template is a notice's wording.  A text block of the template's length meets
it when it holds at least the asked share of the template's distinct words.  To
find every such block without comparing all of them, the words of each template
are ordered by how many documents use them.  A block that meets the template
must hold one of its few rarest words (prefix filter), so only places of those
words join with templates.  Documents shorter than the needed overlap drop out
(length filter), as do places whose surroundings hold too few of the template's
words (positional filter).  What remains is checked block by block.

Everything is DataFrame functions; the templates are a small constant table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplay.llm.words import words

#: (label, wording) that must stand there word for word
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

#: (label, wording) of which a block may miss some words
NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("creative-commons", "licensed under a creative commons license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mozilla", "subject to the terms of the mozilla public license"),
]
CONTAINMENT = 0.8


def _rarity(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of ``vocabulary`` occurs; one small row per word is collected."""
    used = F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word")
    return {r.word: r["count"] for r in docs.select(used).groupBy("word").count().collect()}


def license_notices(docs: DataFrame, id: str = "doc_id", text: str = "text", phrases=PHRASES, notices=NOTICES,
                    containment: float = CONTAINMENT) -> DataFrame:
    """Places of ``phrases`` and ``notices`` in each text.

    Returns one row per place with the document's id, ``n_words``, ``label``,
    ``start`` (index of the place's first word), ``exact`` (whether it is a
    phrase) and ``score`` (share of the wording's distinct words found).  A
    notice has one place for each of its rarest words that lies in such a
    block.  A document always has one more row with a null label, so that null
    and empty texts and those without notices are present too.
    """
    templates = [(label, wording.split(), True) for label, wording in phrases]
    templates += [(label, wording.split(), False) for label, wording in notices]
    docs = docs.select(F.col(id).alias("id"), words(text).alias("words"))
    rarity = _rarity(docs, sorted({w for _, wording, _ in templates for w in wording}))
    index = []
    for label, wording, exact in templates:
        ordered = sorted(set(wording), key=lambda w: (rarity.get(w, 0), w))
        need = len(ordered) if exact else -int(-containment * len(ordered) // 1)
        index += [(word, label, wording, ordered, exact, need) for word in ordered[:len(ordered) - need + 1]]
    reach = max(len(wording) for _, wording, _ in templates) - 1
    table = docs.sparkSession.createDataFrame(
        index, "word string, label string, wording array<string>, tokens array<string>, exact boolean, need int")

    rare = sorted({row[0] for row in index})
    n = F.size("words")
    places = F.when(F.arrays_overlap("words", F.array(*map(F.lit, rare))), F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull()))
    around = lambda i: F.array(*(F.get("words", i + k) for k in range(-reach, reach + 1)))
    place = lambda i: F.struct(F.get("words", i).alias("word"), i.alias("at"), around(i).alias("near"))
    nothing = F.struct(F.lit(None).cast("string").alias("word"), F.lit(0).alias("at"),
                       F.array(F.lit(None).cast("string")).alias("near"))
    rows = (docs.withColumn("places", F.coalesce(places, F.array().cast("array<int>")))
            .select("id", n.cast("long").alias("n_words"),
                    F.inline(F.concat(F.array(nothing), F.transform("places", place)))))

    length = F.size("wording")
    met = (rows.join(F.broadcast(table), "word", "left")
           .where(F.col("word").isNull() | (F.col("n_words") >= F.col("need"))
                  & (F.size(F.array_intersect("near", "tokens")) >= F.col("need"))))
    # Blocks that hold the place, by how many words before it they start.
    before = F.when(F.col("exact"), F.array(F.array_position("wording", F.col("word")).cast("int") - 1)).otherwise(
        F.sequence(F.lit(0), length - 1))
    block = lambda back: F.slice("near", reach + 1 - back, length)
    shared = lambda back: F.when(F.col("exact"), F.when(block(back) == F.col("wording"), F.size("tokens")).otherwise(0)
                                 ).otherwise(F.size(F.array_intersect(block(back), F.col("tokens"))))
    best = F.array_max(F.transform(before, lambda back: F.struct(shared(back).alias("shared"), (-back).alias("offset"))))
    return (met.withColumn("best", F.when(F.col("word").isNotNull(), best))
            .where(F.col("word").isNull() | (F.col("best.shared") >= F.col("need")))
            .select(F.col("id").alias(id), "n_words", "label", (F.col("at") + F.col("best.offset")).cast("long").alias("start"),
                    "exact", (F.col("best.shared") / F.size("tokens")).alias("score")))
