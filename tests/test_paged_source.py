"""The paged data source over pages saved as files (made up for the test)."""

import os

import pytest
from pyspark.sql import functions as F

from safeplay.plans.cleaning import clean_managers
from safeplay.sources.paged import read_paged_feed
from safeplay.sources.xml_pages import code_list_items, parse_pages


def write_pages(folder, total, size, broken=()):
    os.makedirs(folder, exist_ok=True)
    ids = list(range(1, total + 1))
    pages = [ids[i:i + size] for i in range(0, total, size)] or [[]]
    for n, chunk in enumerate(pages, 1):
        items = "".join(f"<item><csSeq>{i}</csSeq><ciSeq>{100 + i}</ciSeq><name17>개인</name17></item>" for i in chunk)
        body = (f"<response><body><items>{items}</items><numOfRows>{size}</numOfRows><pageNo>{n}</pageNo>"
                f"<totalCount>{total}</totalCount></body></response>")
        if n in broken:
            body = body[: len(body) // 2]
        with open(os.path.join(folder, f"page-{n}.xml"), "w", encoding="utf-8") as f:
            f.write(body)


@pytest.mark.parametrize("total,size,pages", [(0, 2, 0), (4, 2, 2), (5, 2, 3)])
def test_page_count_follows_total(spark, tmp_path, total, size, pages):
    folder = str(tmp_path / f"feed{total}")
    write_pages(folder, total, size)
    df = read_paged_feed(spark, folder, page_size=size)
    assert df.count() == pages
    if pages:
        items = parse_pages(df.withColumns({"feed": F.lit("managers"), "pull_id": F.lit(1).cast("bigint")}))
        managers = clean_managers(items)
        assert sorted(r.manager_id for r in managers.collect()) == list(range(1, total + 1))


def test_truncated_page_fails_the_scan(spark, tmp_path):
    folder = str(tmp_path / "broken")
    write_pages(folder, 5, 2, broken={2})
    df = read_paged_feed(spark, folder, page_size=2, retries=1, retry_wait_seconds=0)
    with pytest.raises(Exception):
        df.collect()


def test_code_list_scan(spark, tmp_path):
    folder = str(tmp_path / "codes")
    os.makedirs(folder)
    body = ("<response><body><items><item><code>R01</code><codeNm>fall</codeNm></item>"
            "<item><code>R02</code><codeNm>cut</codeNm></item></items>"
            "<numOfRows>100</numOfRows><totalCount>2</totalCount></body></response>")
    with open(os.path.join(folder, "page-1.xml"), "w", encoding="utf-8") as f:
        f.write(body)
    got = code_list_items(read_paged_feed(spark, folder, page_size=100), "CID022").collect()
    assert sorted((r.code_group, r.code, r.code_name, r.item_pos) for r in got) == [
        ("CID022", "R01", "fall", 0), ("CID022", "R02", "cut", 1)]
