"""Catalog inserts from submission files as they land.

Each micro-batch validates its submissions, quarantines the rejected ones
with their reason and inserts the valid ones. New ids continue from the
highest id of the base catalog and of earlier batches, in submission order,
so a replayed batch receives the same ids again and overwrites its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from totewise import config, schemas
from totewise.operators import catalog as cat
from totewise.streaming.common import landing_stream, read_batches, run_available, write_batch


ISSUED = StructType([StructField("max_id", IntegerType(), True)])


@dataclass
class CatalogStreamState:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def inserted(self) -> str:
        return f"{self.root}/inserted"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def issued(self) -> str:
        """One row per batch: the highest id it issued."""
        return f"{self.root}/issued_ids"


def _batch_handler(base: DataFrame, state: CatalogStreamState, default_image: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = cat.validate_catalog_rows(batch)
        write_batch(checked.filter(F.col("status") != "valid"), state.rejected, batch_id)
        earlier = read_batches(spark, state.issued, ISSUED).filter(F.col("batch_id") < batch_id)
        ids = base.select("id").unionByName(earlier.select(F.col("max_id").alias("id")))
        start = F.coalesce(ids.select(F.max("id")).scalar(), F.lit(0))
        rows = cat.new_catalog_rows(checked.filter(F.col("status") == "valid"), start,
                                    F.current_timestamp().cast("timestamp_ntz"), default_image)
        write_batch(rows, state.inserted, batch_id)
        issued = read_batches(spark, state.inserted, schemas.CATALOG_ENTRIES).filter(F.col("batch_id") == batch_id)
        write_batch(issued.agg(F.max("id").alias("max_id")).filter(F.col("max_id").isNotNull()),
                    state.issued, batch_id)

    return handle


def current_catalog(spark: SparkSession, base: DataFrame, state: CatalogStreamState) -> DataFrame:
    inserted = read_batches(spark, state.inserted, schemas.CATALOG_ENTRIES).drop("batch_id")
    return base.unionByName(inserted)


def run_add_catalog_stream(spark: SparkSession, landing_dir: str, base: DataFrame, state_root: str,
                           default_image: str = config.DEFAULT_CATALOG_IMAGE) -> DataFrame:
    """Insert every landed submission not yet processed; return the catalog afterwards."""
    state = CatalogStreamState(state_root)
    stream = landing_stream(spark, landing_dir, schemas.CATALOG_SUBMISSIONS)
    run_available(stream, _batch_handler(base, state, default_image), state.checkpoint)
    return current_catalog(spark, base, state)
