"""Product catalog: validation of submissions, identity inserts and the listing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from totewise import config
from totewise.operators.numbering import number_rows

# The longest leading decimal number, as an entry form reads typed text:
# optional sign, digits with optional fraction (or a bare fraction), optional exponent.
LEADING_NUMBER = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"


def leading_number(c: str | Column) -> Column:
    """Text of the leading number, or NULL when the text does not start with one."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(LEADING_NUMBER), F.regexp_extract(col, LEADING_NUMBER, 1))


def validate_catalog_rows(submissions: DataFrame) -> DataFrame:
    """Add ``status`` ('valid' or the first failing reason) and ``price_value``.

    Checks in order: no_name, no_origin, no_price (missing, no leading number,
    or zero), bad_price (too large for decimal(10,2)), too_long. Blank-only
    names and negative prices are valid.
    """
    number = leading_number("price")
    as_double = number.try_cast("double")
    as_price = number.try_cast(DecimalType(10, 2))
    too_long = ((F.length("name") > config.CATALOG_NAME_MAX)
                | (F.length("origin") > config.CATALOG_ORIGIN_MAX)
                | F.coalesce(F.length("image_url") > config.CATALOG_IMAGE_MAX, F.lit(False)))
    status = (F.when(F.col("name").isNull() | (F.col("name") == ""), F.lit("no_name"))
              .when(F.col("origin").isNull() | (F.col("origin") == ""), F.lit("no_origin"))
              .when(number.isNull() | (as_double == 0), F.lit("no_price"))
              .when(as_price.isNull(), F.lit("bad_price"))
              .when(too_long, F.lit("too_long"))
              .otherwise(F.lit("valid")))
    return (submissions.withColumn("status", status)
            .withColumn("price_value", F.when(F.col("status") == "valid", as_price)))


def with_new_ids(valid: DataFrame, start_id: Column) -> DataFrame:
    """Valid submissions with ids ``start_id + 1, + 2, ...`` by submission order."""
    numbered = number_rows(valid, [F.col("submitted_at").asc(), F.col("request_id").asc()], "_seq")
    return numbered.withColumn("id", (start_id + F.col("_seq")).cast("int")).drop("_seq")


def catalog_rows(identified: DataFrame, created: Column, default_image: str = config.DEFAULT_CATALOG_IMAGE) -> DataFrame:
    """Valid submissions with an ``id`` as catalog rows; a missing image becomes the default one."""
    image = F.when(F.col("image_url").isNull() | (F.col("image_url") == ""), F.lit(default_image)) \
        .otherwise(F.col("image_url"))
    return identified.select("id", "name", "origin", F.col("price_value").alias("price"), image.alias("image_url"),
                             created.alias("created_at"))


def new_catalog_rows(valid: DataFrame, start_id: Column, now: _dt.datetime | Column,
                     default_image: str = config.DEFAULT_CATALOG_IMAGE) -> DataFrame:
    """Valid submissions as catalog rows with the ids after ``start_id``."""
    created = now if isinstance(now, Column) else F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    return catalog_rows(with_new_ids(valid, start_id), created, default_image)


def append_catalog(catalog: DataFrame, submissions: DataFrame, now: _dt.datetime | Column,
                   default_image: str = config.DEFAULT_CATALOG_IMAGE) -> DataFrame:
    """The catalog after inserting every valid submission with the next identity ids."""
    valid = validate_catalog_rows(submissions).filter(F.col("status") == "valid")
    start = F.coalesce(catalog.select(F.max("id")).scalar(), F.lit(0))
    return catalog.unionByName(new_catalog_rows(valid, start, now, default_image))


def list_catalog(catalog: DataFrame, placeholder_image: str = config.PLACEHOLDER_CATALOG_IMAGE
                 ) -> DataFrame:
    """All items, highest id first, with a '$' price text and a placeholder for missing images."""
    image = F.when(F.col("image_url").isNull() | (F.col("image_url") == ""), F.lit(placeholder_image)) \
        .otherwise(F.col("image_url"))
    return (catalog.select("id", "name", "origin",
                           F.concat(F.lit("$"), F.col("price").cast(DecimalType(10, 2)).cast("string"))
                           .alias("price_text"),
                           image.alias("image"))
            .orderBy(F.col("id").desc()))
