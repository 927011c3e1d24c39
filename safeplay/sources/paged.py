"""A paged feed as a Spark data source: one input partition per page.

The register's services answer one page of XML per request (up to 10,000
items).  ``PagedFeed`` learns the total from page 1 on the driver, plans one
partition per page, and lets executors fetch the pages in parallel.  A page
that fails or arrives truncated is retried, then the scan fails: partial
data is never returned as if complete.  A total of 0 yields no rows.

How a page is fetched is pluggable: the ``fetcher`` option names a function
``module:function`` called as ``fetch(endpoint, page_no, page_size, options)``
and returning ``(http_status, body)``.  ``file_fetcher`` serves pages saved
as files, which is how staged pages are re-read without calling the service.

Usage::

    spark.dataSource.register(PagedFeed)
    pages = (spark.read.format("paged_feed")
             .option("endpoint", url).option("page_size", "10000")
             .option("fetcher", "mypackage.http:fetch").load())
"""

import datetime
import importlib
import math
import os
import re
import time

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "page_no int, fetched_at timestamp_ntz, http_status int, body string"

_TOTAL = re.compile(r"<totalCount>\s*([0-9]+)\s*</totalCount>")


def file_fetcher(endpoint, page_no, page_size, options):
    """Serve ``{endpoint}/page-{page_no}.xml``; a missing file is a 404."""
    path = os.path.join(endpoint, f"page-{page_no}.xml")
    if not os.path.exists(path):
        return 404, ""
    with open(path, encoding="utf-8") as f:
        return 200, f.read()


def _resolve(name):
    module, func = name.split(":")
    return getattr(importlib.import_module(module), func)


def _complete(status, body, root="response"):
    return status == 200 and body is not None \
        and re.search(rf"</{root}\s*>(?:\s|<!--.*?-->)*\Z", body, re.DOTALL) is not None \
        and _TOTAL.search(body) is not None


def fetch_page(options, page_no):
    """Fetch one page with retries; raises when no complete copy arrives."""
    fetch = _resolve(options.get("fetcher", "safeplay.sources.paged:file_fetcher"))
    size = int(options.get("page_size", "10000"))
    retries = int(options.get("retries", "3"))
    wait = float(options.get("retry_wait_seconds", "1"))
    for attempt in range(retries + 1):
        status, body = fetch(options["endpoint"], page_no, size, options)
        if _complete(status, body, options.get("root", "response")):
            return status, body
        if attempt < retries:
            time.sleep(wait * (attempt + 1))
    raise RuntimeError(f"page {page_no} of {options['endpoint']} did not arrive complete (status {status})")


class PageReader(DataSourceReader):
    def __init__(self, options):
        self.options = dict(options)

    def partitions(self):
        _, first = fetch_page(self.options, 1)
        total = int(_TOTAL.search(first).group(1))
        size = int(self.options.get("page_size", "10000"))
        pages = 0 if total == 0 else math.ceil(total / size)
        return [InputPartition(p) for p in range(1, pages + 1)]

    def read(self, partition):
        if partition is None:
            # A total of 0 plans no pages; Spark then reads one empty split.
            return
        status, body = fetch_page(self.options, partition.value)
        yield (partition.value, datetime.datetime.now(), status, body)


class PagedFeed(DataSource):
    """``spark.read.format("paged_feed")``: one row per page of a paged XML feed."""

    @classmethod
    def name(cls):
        return "paged_feed"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return PageReader(self.options)


def read_paged_feed(spark, endpoint, page_size=10000, fetcher=None, **options):
    """Pages of one feed as (page_no, fetched_at, http_status, body)."""
    spark.dataSource.register(PagedFeed)
    reader = spark.read.format("paged_feed").option("endpoint", endpoint).option("page_size", str(page_size))
    if fetcher:
        reader = reader.option("fetcher", fetcher)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
