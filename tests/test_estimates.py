"""Approximate jobs within their error bounds, and model quality on held-out rows."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from safeplay import jobs
from safeplay.context import Register
from safeplay.plans import inspections, prediction, regions


def test_distinct_facility_estimates(spark, sf001):
    est = {r.cause_code: r.facility_estimate for r in jobs.approx_distinct_facilities(spark, sf001).collect()}
    table = jobs.accident_table(spark, sf001)
    exact = {r.cause_code: r.n for r in table.groupBy("cause_code")
             .agg(F.count_distinct("facility_code").alias("n")).collect()}
    assert set(est) == set(exact)
    for code, n in exact.items():
        assert abs(est[code] - n) <= max(0.05 * n, 2)


def test_interval_quantiles_rank_bound(spark, sf001):
    r = Register(spark, sf001)
    gaps = inspections.inspection_intervals(r.inspection_rows)
    reg = regions.with_region(r.facility_table).where(F.col("region").isNotNull()).select("facility_id", "region")
    values = {}
    for row in gaps.join(reg, "facility_id").select("region", "gap_days").collect():
        values.setdefault(row.region, []).append(row.gap_days)
    for row in jobs.approx_interval_quantiles(spark, sf001).collect():
        vals = sorted(values[row.region])
        n = len(vals)
        assert row.interval_count == n
        for q, v in ((0.5, row.median_gap_days), (0.9, row.p90_gap_days)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_equipment_types_bound(spark, sf001):
    counts = jobs.equipment_type_counts(spark, sf001).where("region is not null and type_code is not null")
    exact = {}
    for row in counts.collect():
        exact.setdefault(row.region, {})[row.type_code] = row.equipment_count
    got = {}
    for row in jobs.approx_top_equipment_types(spark, sf001).collect():
        got.setdefault(row.region, []).append((row.rank, row.type_code, row.estimated_count))
    for region, by_code in exact.items():
        n = sum(by_code.values())
        top = sorted(got[region])
        assert [t[0] for t in top] == list(range(1, min(5, len(by_code)) + 1))
        for _, code, est in top:
            assert abs(est - by_code[code]) <= 0.01 * n
        fifth = sorted(by_code.values(), reverse=True)[min(5, len(by_code)) - 1]
        must = {c for c, v in by_code.items() if v > fifth + 0.02 * n}
        assert must <= {t[1] for t in top}
        assert [t[2] for t in top] == sorted((t[2] for t in top), reverse=True)


def test_risk_score_auc_on_held_out_facilities(spark, sf001):
    r = Register(spark, sf001)
    scores = jobs.accident_risk_scores(spark, sf001)
    assert scores.count() == r.facility_table.count()
    assert scores.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    labels = prediction.risk_labels(
        prediction.facility_features(r.facility_table, r.equipment_table, r.clean_inspections), r.accident_table)
    held = scores.join(labels.select("facility_id", "label"), "facility_id").where(prediction.held_out("facility_id"))
    assert prediction.auc(held) >= 0.62


def test_risk_scores_in_a_session_that_has_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    ids = spark.range(40).withColumnRenamed("id", "facility_id")
    facilities = ids.select("facility_id", F.concat(F.lit("1-"), "facility_id").alias("facility_code"), *(
        F.lit("A").alias(c) for c in ("setting", "mandate", "ownership", "place_code", "surface_code")))
    scores = prediction.accident_risk_scores(
        facilities, ids.withColumn("type_code", F.lit("S")), ids.withColumn("passed", F.lit("Y")),
        facilities.where("facility_id % 2 = 0").select("facility_code"))
    assert scores.where("risk_score between 0 and 1").count() == 40


def test_cause_classifier_accuracy_on_held_out_accidents(spark, sf001):
    table = jobs.accident_table(spark, sf001)
    pred = jobs.accident_cause_classifier(spark, sf001)
    held = table.where(prediction.held_out("accident_id"))
    assert pred.count() == held.count()
    acc = (pred.join(held, "accident_id")
           .agg(F.avg((F.col("predicted_cause") == F.col("cause_code")).cast("double"))).first()[0])
    assert acc >= 0.85
