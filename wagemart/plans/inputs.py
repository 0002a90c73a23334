"""Resolve a job's `folder` as either a published warehouse or a folder of raw tables."""

from pyspark.sql import SparkSession

from wagemart.cleaning.responses import CleanSurvey
from wagemart.facts import Facts
from wagemart.sources.tables import Sources
from wagemart.storage.scratch import create_scratch_folder
from wagemart.warehouse.load import load_warehouse
from wagemart.warehouse.published import Warehouse


def open_facts(spark: SparkSession, folder: str, *, priced: bool = True) -> Facts:
    """Open the warehouse at `folder`, or derive facts from its raw tables without storing them."""
    if Warehouse.exists(spark, folder):
        return Warehouse(spark, folder)
    return CleanSurvey.read(spark, folder, priced=priced)


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open the warehouse at `folder`, or load its raw tables into a scratch warehouse."""
    if Warehouse.exists(spark, folder):
        return Warehouse(spark, folder)
    return load_warehouse(
        Sources.read(spark, folder), create_scratch_folder(spark, "warehouse")
    )
