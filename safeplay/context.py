"""Lazy access to the register's feeds and derived tables for one job.

``Register(spark, folder)`` reads each feed once (with its declared schema)
and builds derived tables on first use.  Everything stays a lazy DataFrame,
so a job that needs, say, the facility table and the accident table gets one
plan in which Spark reuses shared scans and exchanges.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from safeplay.plans import cleaning, tables
from safeplay.sources.feeds import read_feed
from safeplay.sources.xml_pages import parse_pages


class Register:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.folder, name)

    # raw feeds
    @cached_property
    def facility_items(self):
        return self.feed("facility_items")

    @cached_property
    def location_rows(self):
        return self.feed("location_rows")

    @cached_property
    def geo_hits(self):
        return self.feed("geo_hits")

    @cached_property
    def equipment_items(self):
        return self.feed("equipment_items")

    @cached_property
    def inspection_items(self):
        return self.feed("inspection_items")

    @cached_property
    def accident_items(self):
        return self.feed("accident_items")

    @cached_property
    def feed_pages(self):
        return self.feed("feed_pages")

    @cached_property
    def code_items(self):
        return self.feed("code_items")

    # staged clean tables (with arrival columns where the feed has them)
    @cached_property
    def manager_items(self):
        return parse_pages(self.feed_pages, "managers")

    @cached_property
    def clean_facilities(self):
        return cleaning.clean_facilities(self.facility_items, self.location_rows)

    @cached_property
    def clean_facilities_literal(self):
        return cleaning.clean_facilities(self.facility_items, self.location_rows, literal=True)

    @cached_property
    def clean_accidents(self):
        return cleaning.clean_accidents(self.accident_items)

    @cached_property
    def accident_rows(self):
        """Clean accidents, copies at one arrival position included."""
        return cleaning.clean_accidents(self.accident_items, dedupe=False)

    @cached_property
    def inspection_rows(self):
        """Clean verdicts, copies at one arrival position included; for jobs
        that keep one row per key or aggregate with min / max / distinct."""
        return cleaning.clean_inspections(self.inspection_items, dedupe=False)

    @cached_property
    def clean_equipment(self):
        return cleaning.clean_equipment(self.equipment_items)

    @cached_property
    def clean_inspections(self):
        return cleaning.clean_inspections(self.inspection_items)

    @cached_property
    def clean_managers(self):
        return cleaning.clean_managers(self.manager_items)

    # dimensions
    @cached_property
    def accident_causes(self):
        return tables.accident_causes(self.code_items)

    @cached_property
    def operation_types(self):
        return tables.operation_types(self.code_items)

    @cached_property
    def place_types(self):
        return tables.place_types(self.code_items)

    @cached_property
    def surface_types(self):
        return tables.surface_types(self.clean_equipment)

    # published tables
    @cached_property
    def latest_inspection(self):
        return tables.latest_inspection(self.inspection_rows)

    @cached_property
    def facility_table(self):
        return tables.facility_table(self.clean_facilities, self.inspection_rows, self.clean_equipment)

    @cached_property
    def facility_table_literal(self):
        return tables.facility_table_literal(
            self.clean_facilities_literal, self.inspection_rows, self.clean_equipment)

    @cached_property
    def accident_table(self):
        return tables.accident_table(self.accident_rows)

    @cached_property
    def equipment_table(self):
        return tables.equipment_table(self.clean_equipment)

    @cached_property
    def manager_table(self):
        return tables.manager_table(self.clean_managers)

    def published(self) -> dict:
        """The eight published tables by name."""
        return {
            "facility_table": self.facility_table,
            "accident_table": self.accident_table,
            "accident_causes": self.accident_causes,
            "surface_types": self.surface_types,
            "equipment_table": self.equipment_table,
            "manager_table": self.manager_table,
            "operation_types": self.operation_types,
            "place_types": self.place_types,
        }
