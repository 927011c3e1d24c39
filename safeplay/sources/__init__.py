"""Readers for the register's feeds."""

from safeplay.sources.feeds import read_feed, read_table
from safeplay.sources.xml_pages import parse_pages, usable_pages

__all__ = ["read_feed", "read_table", "parse_pages", "usable_pages"]
