"""The corpus pipeline over made-up documents with odd rows and columns that the stages might use inside."""

import os
import random

import corpus_pipeline
from safeplay.llm.bpe_codec import BpeCodec

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, corpus_row string, Spans string, "
          "toxicity string, score string, component_id string, row string")
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo", "sa", "ne") for b in ("n", "rt", "lim", "shu", "pe", "gra")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "x", -1, *"abcdef") for i, t in rows], SCHEMA)


def test_all_stages_on_odd_rows(spark, tmp_path):
    rng = random.Random(8)
    passage, copied = prose(rng, 30), prose(rng, 60)
    # "zorgul" stands for an insult.
    labelled = [(n, prose(rng, 60) + (" zorgul" * 3 if n % 4 == 0 else "")) for n in range(400)]
    rows = labelled + [(1000, copied), (1000, copied), (None, copied), (1001, f"{prose(rng, 20)} {passage}"), (1002, None),
                       (1003, ""), (None, "write to ann@example.com or +1 555 123 4567"), (1004, prose(rng, 80) + " zorgul zorgul zorgul")]
    folder = str(tmp_path)
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(400)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        assert {tuple(r) for r in docs.select("corpus_row", "Spans", "toxicity", "score", "component_id", "row").collect()} == {tuple("abcdef")}
        kept.append(sorted(str(r.doc_id) for r in docs.collect()))
    clean = {str(n) for n in range(400) if n % 4}
    # The model has learned from few texts, so one in a hundred may be misjudged.
    assert len(clean - set(kept[0])) <= 3 and "1004" not in kept[0] and len(kept[0]) < 320
    assert kept[1].count("1000") == 1 and len(kept[0]) - len(kept[1]) == 2
    assert set(kept[1]) - set(kept[2]) == {"1001"} and kept[3] == kept[2]
    texts = {r.text for r in docs.where("doc_id is null").collect()}
    assert texts == {"write to <email> or <phone>"}
    assert docs.where("n_chars != length(text)").count() == 0

    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert len(tokens) == len(set(kept[3])) and all(r.exact for r in tokens.values())
    assert tokens[1002].token_ids is None and tokens[1003].token_ids == []


def test_a_table_without_sizes_can_be_redacted(spark):
    docs = documents(spark, [(1, "ann@example.com")]).drop("n_chars")
    assert corpus_pipeline.redact_personal_data(spark, docs, "").first().text == "<email>"


def test_round_trip_equals_encoding_and_decoding(spark, monkeypatch):
    codec = BpeCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(9)
    docs = documents(spark, enumerate([None, "", "é <|endoftext|>\n", prose(rng, 200_000), None, "x", *map(str, range(600))])).coalesce(1)
    rows = docs.select("text", codec.encode("text").alias("ids"), codec.round_trip("text").alias("both")).collect()
    assert len(rows) == 606 and all(r.both.ids == r.ids and r.both.decoded == r.text for r in rows)
