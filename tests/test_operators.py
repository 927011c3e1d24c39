"""Operators checked against brute-force versions on rows built here."""

import math
import random

from pyspark.sql import functions as F

from safeplay.operators.components import connected_components
from safeplay.operators.proximity import EARTH_RADIUS_M, pairs_within


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(260)]
    # a long chain, a star around one hot node and a self-loop
    edges += [(1000 + i, 1001 + i) for i in range(40)] + [(5000, 5001 + i) for i in range(60)] + [(9, 9)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = brute_components([e for e in edges if e[0] != e[1]] + [(9, 9)])
    assert got == want


def test_components_with_struct_nodes(spark):
    edges = [((0, 1), (1, 10)), ((0, 2), (1, 10)), ((0, 3), (1, 11)), ((0, 4), (1, 11)), ((0, 4), (1, 12))]
    df = spark.createDataFrame(edges, "src struct<kind:int,id:long>, dst struct<kind:int,id:long>")
    got = {(r.node.kind, r.node.id): (r.component.kind, r.component.id) for r in connected_components(df).collect()}
    assert got[(1, 10)] == (0, 1) and got[(0, 2)] == (0, 1)
    assert got[(1, 12)] == (0, 3) and got[(0, 4)] == (0, 3)


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def test_pairs_within_match_brute_force(spark):
    rng = random.Random(3)
    pts = []
    for i in range(400):
        # clusters of points a few metres to a few hundred metres apart, plus a polar and a dateline group
        base = [(37.5, 127.0), (35.1, 129.0), (89.9995, 10.0), (0.0, 179.9997)][i % 4]
        pts.append((i, base[0] + rng.uniform(-0.002, 0.002), base[1] + rng.uniform(-0.002, 0.002)))
    pts.append((1000, 37.5, 127.0))
    pts.append((1001, 37.5, 127.0))
    pts.append((1002, None, 127.0))
    df = spark.createDataFrame(pts, "id long, lat double, lng double")
    got = {(r.id_a, r.id_b): r.distance_m for r in pairs_within(df, 50.0).collect()}
    valid = [p for p in pts if p[1] is not None]
    want = {}
    for i, a in enumerate(valid):
        for b in valid[i + 1:]:
            d = haversine(a[1:], b[1:])
            if d <= 50.0:
                want[(min(a[0], b[0]), max(a[0], b[0]))] = d
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_first_per_key_total_order(spark):
    from safeplay.operators.dedup import first_per_key
    df = spark.createDataFrame([(1, 3, "a"), (1, 1, "b"), (1, 1, "c"), (2, None, "d"), (2, 5, "e")],
                               "k int, o int, v string")
    got = sorted((r.k, r.v) for r in first_per_key(df, "k", [F.col("o").asc_nulls_last(), "v"]).collect())
    assert got == [(1, "b"), (2, "e")]


def test_duplicate_groups_match_union_find(spark, sf001):
    """Serials linked by a shared normalised code or equal coordinates, checked
    against a union-find over the same links built in Python."""
    from safeplay import jobs
    from safeplay.sources.feeds import read_feed
    items = read_feed(spark, sf001, "facility_items").collect()
    locations = read_feed(spark, sf001, "location_rows").collect()

    def norm(p):
        return (p.lstrip("0") or "0") if p.isdigit() and p.isascii() else p

    serial = {}
    for r in items:
        if r.facility_id is not None and r.facility_id.isascii() and r.facility_id.isdigit():
            serial.setdefault(int(r.facility_id), []).append(r)
    edges, by_key = [], {}
    for sid, rows in serial.items():
        for r in rows:
            if r.code1 is not None and r.code2 is not None:
                by_key.setdefault(("code", norm(r.code1) + "-" + norm(r.code2)), set()).add(sid)
    for r in locations:
        if r.facility_id in serial and r.lat is not None and r.lng is not None:
            by_key.setdefault(("xy", r.lat, r.lng), set()).add(r.facility_id)
    for members in by_key.values():
        m = sorted(members)
        edges += [(m[0], x) for x in m[1:]]
    comp = brute_components(edges)
    sizes = {}
    for n, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    want = {(n, c, sizes[c]) for n, c in comp.items() if sizes[c] >= 2}
    got = {tuple(r) for r in jobs.duplicate_facility_groups(spark, sf001).collect()}
    assert got == want


def test_manager_components_match_union_find(spark, sf001):
    from safeplay import jobs
    rows = jobs.clean_managers(spark, sf001).collect()
    edges = [(("f", r.facility_id), ("m", r.manager_id)) for r in rows]
    comp = brute_components(edges)
    members = {}
    for node, c in comp.items():
        members.setdefault(c, []).append(node)
    want = set()
    for nodes in members.values():
        facilities = sorted(n[1] for n in nodes if n[0] == "f")
        managers = [n for n in nodes if n[0] == "m"]
        for f in facilities:
            want.add((f, facilities[0], len(facilities), len(managers)))
    got = {tuple(r) for r in jobs.manager_facility_components(spark, sf001).collect()}
    assert got == want


def test_geocode_resolver_answers_only_misses(spark):
    from safeplay.operators.geocoding import geocode
    # Addresses and coordinates made up for the test.
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, "c"), (5, None)], "row_no long, address string")
    hits = spark.createDataFrame([("a", 2, 1.0, 1.0), ("a", 1, 2.0, 2.0)], "address string, hit_no int, lat double, lng double")

    def resolver(pdf):
        known = pdf[pdf["address"] == "b"].copy()
        known["lat"], known["lng"] = 9.0, 9.5
        return known

    got = sorted((r.row_no, r.hit_lat, r.hit_lng) for r in geocode(rows, hits, resolver=resolver).collect())
    assert got == [(1, 2.0, 2.0), (2, 9.0, 9.5), (3, 9.0, 9.5)]
    assert sorted(r.row_no for r in geocode(rows, hits).collect()) == [1]


def test_reverse_geocode_resolver_answers_only_misses(spark):
    from safeplay.operators.geocoding import reverse_geocode
    # Coordinates and addresses made up for the test.
    rows = spark.createDataFrame([(1, 1.0, 1.0), (2, 3.0, 3.0), (3, 4.0, 4.0)], "row_no long, lat double, lng double")
    hits = spark.createDataFrame([("x", 1, 1.0, 1.0)], "address string, hit_no int, lat double, lng double")

    def resolver(pdf):
        known = pdf[pdf["lat"] == 3.0].copy()
        known["address"] = "resolved"
        return known

    got = sorted((r.row_no, r.hit_address) for r in reverse_geocode(rows, hits, resolver=resolver).collect())
    assert got == [(1, "x"), (2, "resolved")]
