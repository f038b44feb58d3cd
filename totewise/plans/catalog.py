"""Catalog insert: submissions become catalog rows, or are set aside with the reason.

The catalog is a folder that only ever grows. Beside it lies a table of issued ids: which catalog id each submission got, and when.
Ids are written there first and the catalog rows after that. So a rerun finds its submissions there and adds nothing,
and a run that was stopped between the two writes is completed by the next one, with the same ids.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from totewise import config, schemas
from totewise.operators import catalog as cat
from totewise.session import stored
from totewise.sources import writers
from totewise.sources.tables import read_if_present

ISSUED_IDS = "request_id long, id int, created_at timestamp_ntz"


@dataclass
class CatalogTables:
    """Folders of the catalog, its issued ids, and the rejected submissions of the last run."""

    catalog: str
    issued: str
    rejected: str


def issue_ids(spark: SparkSession, valid: DataFrame, tables: CatalogTables, now: _dt.datetime) -> None:
    """Append the next free ids for the valid submissions that have none, in order of submission."""
    issued = read_if_present(spark, tables.issued, ISSUED_IDS)
    used = spark.read.schema(schemas.CATALOG_ENTRIES).parquet(tables.catalog).select("id").union(issued.select("id"))
    start = F.lit(used.agg(F.max("id")).first()[0] or 0)
    fresh = valid.join(issued.select(F.col("request_id").alias("_known")), F.col("request_id") == F.col("_known"), "left_anti")
    rows = stored(cat.with_new_ids(fresh, start).select("request_id", "id", F.lit(now).cast("timestamp_ntz").alias("created_at")), "issued")
    if not rows.isEmpty():
        writers.append_rows(rows, tables.issued)


def run_add_catalog(spark: SparkSession, submissions: DataFrame, tables: CatalogTables, now: _dt.datetime,
                    default_image: str = config.DEFAULT_CATALOG_IMAGE) -> DataFrame:
    """Append all valid submissions to the catalog and write the rejected ones with their reason; returns the catalog.

    No existing file is rewritten, and a rerun adds nothing. Runs on one catalog must follow each other.
    """
    checked = stored(cat.validate_catalog_rows(submissions), "submissions")
    writers.replace_table(checked.filter(F.col("status") != "valid").drop("price_value"), tables.rejected)
    valid = checked.filter(F.col("status") == "valid")
    issue_ids(spark, valid, tables, now)
    catalog = spark.read.schema(schemas.CATALOG_ENTRIES).parquet(tables.catalog)
    issued = read_if_present(spark, tables.issued, ISSUED_IDS)
    rows = cat.catalog_rows(valid.join(issued, "request_id"), F.col("created_at"), default_image)
    missing = stored(rows.join(catalog.select(F.col("id").alias("_present")), F.col("id") == F.col("_present"), "left_anti"), "new-entries")
    if not missing.isEmpty():
        writers.append_rows(missing, tables.catalog)
    return spark.read.schema(schemas.CATALOG_ENTRIES).parquet(tables.catalog)
