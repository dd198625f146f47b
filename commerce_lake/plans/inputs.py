"""Lazily derived datasets shared by the reports of one run.

`Inputs` reads the raw datasets under a root and exposes each cleaned or
joined dataset as a property built on first use. Properties return DataFrames
(plans), not data: every report still compiles into one Catalyst plan from
the Parquet scans, with pruning and pushdown intact.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.operators import joins, treatment
from commerce_lake.sources.tables import read_table


class Inputs:
    """Raw and derived datasets of one lake root."""

    def __init__(self, spark: SparkSession, root: str,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})

    def raw(self, name: str) -> DataFrame:
        """A raw dataset; `overrides` can stand in for any of them (for example one landing batch)."""
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.root, name)

    @cached_property
    def orders(self) -> DataFrame:
        return treatment.clean_orders(self.raw("shop_orders"))

    @cached_property
    def lines(self) -> DataFrame:
        return treatment.clean_order_lines(self.raw("order_lines"))

    @cached_property
    def buyers(self) -> DataFrame:
        return treatment.clean_buyers(self.raw("buyers"))

    @cached_property
    def merchants(self) -> DataFrame:
        return treatment.clean_merchants(self.raw("merchants"))

    @cached_property
    def products(self) -> DataFrame:
        return treatment.clean_products(self.raw("products"), self.raw("category_names"))

    @cached_property
    def reviews(self) -> DataFrame:
        return treatment.clean_reviews(self.raw("reviews"))

    @cached_property
    def geo_points(self) -> DataFrame:
        return treatment.clean_geo_points(self.raw("geo_points"))

    @cached_property
    def centroids(self) -> DataFrame:
        return treatment.zip_centroids(self.geo_points)

    @cached_property
    def wide(self) -> DataFrame:
        return joins.join_order_items(self.lines, self.orders, self.products, self.merchants,
                                      self.buyers)

    @cached_property
    def sold(self) -> DataFrame:
        return joins.sold_lines(self.wide)

    @cached_property
    def sold_without_sellers(self) -> DataFrame:
        """Sold lines without the attributes of their sellers, whose table is not read then."""
        return joins.sold_lines(joins.join_order_items(self.lines, self.orders, self.products, None, self.buyers))

    @cached_property
    def extract(self) -> DataFrame:
        from commerce_lake.operators.delivery import delivery_extract
        return delivery_extract(self.wide)

    @cached_property
    def payments(self) -> DataFrame:
        from commerce_lake.sources.payments import land_payment_records
        return land_payment_records(self.raw("payment_records"))


class LakeInputs(Inputs):
    """Datasets of a lake whose treatment stage has already run.

    Reports built on it read the cleaned datasets from the clean zone (or
    from bucketed tables, when the run wrote them) instead of cleaning the
    raw data again: clean once, report many times.
    """

    def __init__(self, spark: SparkSession, lake_root: str, raw_root: str,
                 tables: dict[str, str] | None = None):
        super().__init__(spark, raw_root)
        from commerce_lake.sources.lake import Lake
        self.lake = Lake(lake_root)
        self.tables = dict(tables or {})

    def _clean(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.spark.table(self.tables[name])
        return self.spark.read.parquet(self.lake.path("clean", name))

    @cached_property
    def orders(self) -> DataFrame:
        return self._clean("orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self._clean("order_lines")

    @cached_property
    def buyers(self) -> DataFrame:
        return self._clean("buyers")

    @cached_property
    def merchants(self) -> DataFrame:
        return self._clean("merchants")

    @cached_property
    def products(self) -> DataFrame:
        return self._clean("products")

    @cached_property
    def reviews(self) -> DataFrame:
        return self._clean("reviews")

    @cached_property
    def geo_points(self) -> DataFrame:
        return self._clean("geo_points")

    @cached_property
    def payments(self) -> DataFrame:
        return self.spark.read.parquet(self.lake.path("staged", "payments"))
