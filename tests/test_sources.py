"""XML page parsing and completeness on pages built here.

The page bodies are made up for the test: a good page, a truncated copy,
an error document, an empty 503 reply, a duplicate delivery, and items
with absent, empty and entity-encoded tags.
"""

import datetime

from safeplay.plans.managers import feed_completeness
from safeplay.schemas import FEEDS
from safeplay.sources.xml_pages import parse_pages

T = datetime.datetime(2026, 12, 1, 12, 50)


def page(items, total, size=2, root_close=True):
    body = "<response><body><items>" + "".join(items) + f"</items><numOfRows>{size}</numOfRows><totalCount>{total}</totalCount></body>"
    return body + ("</response>" if root_close else "")


def pages_df(spark):
    good1 = page(["<item><csSeq>1</csSeq><ciSeq>007</ciSeq><name17></name17></item>",
                  "<item><csSeq>A&amp;B</csSeq><ciSeq> 5 </ciSeq><csEnd>2025-01-01</csEnd></item>"], 5)
    good2 = page(["<item><csSeq>3</csSeq><ciSeq>9</ciSeq><name17>단체</name17></item>",
                  "<item><csSeq>4</csSeq><ciSeq>9</ciSeq></item>"], 5)
    truncated = good2[: len(good2) // 2]
    rows = [
        ("managers", 1, 1, T, 200, good1),
        ("managers", 1, 1, T, 200, good1),                                  # delivered twice
        ("managers", 1, 2, T, 200, truncated),                              # truncated body
        ("managers", 1, 2, T + datetime.timedelta(seconds=30), 200, good2),  # retried in full
        ("managers", 1, 3, T, 503, ""),                                     # failed, never retried
        ("managers", 2, 1, T, 500, "<html><body>error</body></html>"),
    ]
    return spark.createDataFrame(rows, FEEDS["feed_pages"])


def test_parse_pages_uses_usable_latest_copies(spark):
    got = sorted(tuple(r) for r in parse_pages(pages_df(spark)).drop("fetched_at").collect())
    assert got == [
        (1, 1, 0, "1", "007", "", None, None),
        (1, 1, 1, "A&B", " 5 ", None, None, "2025-01-01"),
        (1, 2, 0, "3", "9", "단체", None, None),
        (1, 2, 1, "4", "9", None, None, None),
    ]


def test_feed_completeness_flags_missing_pages(spark):
    got = {r.pull_id: r for r in feed_completeness(pages_df(spark)).collect()}
    one = got[1]
    assert (one.total_count, one.page_size, one.expected_pages, one.received_pages, one.missing_pages,
            one.item_count, one.complete) == (5, 2, 3, 2, 1, 4, False)
    two = got[2]
    assert (two.total_count, two.expected_pages, two.received_pages, two.item_count, two.complete) == (
        None, None, 0, 0, False)


def test_empty_total_gives_zero_pages(spark):
    rows = [("managers", 7, 1, T, 200, page([], 0))]
    r = feed_completeness(spark.createDataFrame(rows, FEEDS["feed_pages"])).first()
    assert (r.expected_pages, r.received_pages, r.missing_pages, r.item_count, r.complete) == (0, 0, 0, 0, True)
