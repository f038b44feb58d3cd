"""Next-fit tote packing under weight and volume caps.

Packing is sequential inside a group (work date, store, category): a unit goes
into the open tote if both running loads stay at or under their caps, else the
next tote opens. Groups are independent, so the job hash-partitions lines by
group, sorts each partition into packing order, and folds over the sorted
stream with a constant-size state per partition. No group is ever gathered
into memory: a large group only makes its task longer, never larger.

Integer packing (``pack_totes``) steps one *line* at a time in closed form and
emits one compact run per line; the JVM expands runs into (line, tote) rows.
Float packing (``pack_totes_float``) adds double-precision loads one *unit*
at a time, for parity with float-based packers at exact-fill boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from totewise.config import ToteProfile, tote_profile

GROUP = ["work_date", "store_no", "category"]


def pack_order() -> list[Column]:
    """Packing order inside a group: walk location, zone, heavy first, big first, line id."""
    return [F.col("loc").asc(), F.col("zone").asc(), F.col("unit_weight_g").desc_nulls_last(),
            F.col("qty").desc(), F.col("line_id").asc()]


def sequence_for_packing(packable: DataFrame) -> DataFrame:
    """Add ``pack_seq``: 1..n in packing order within each group."""
    w = Window.partitionBy(*GROUP).orderBy(*pack_order())
    return packable.withColumn("pack_seq", F.row_number().over(w))


def _sorted_groups(packable: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Hash-partition by group and sort each partition into packing order.

    The partition count is explicit so adaptive execution keeps the packing
    stage spread over all cores even when the shuffled bytes are few: the
    fold costs CPU per line, not I/O per byte.
    """
    n = num_partitions or int(packable.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packable.repartition(n, *GROUP).sortWithinPartitions(*[F.col(c) for c in GROUP], *pack_order())


def _line_runs(wcap: int, vcap: int):
    """Closed-form next-fit, one step per line, over a partition sorted by group and order.

    State is the open tote number and its integer loads. For a line of ``q``
    units of weight ``w`` and volume ``v`` it emits: ``k`` units into the open
    tote, then ``n`` fresh totes of ``c`` units each except the last, which
    gets ``m``. A NULL weight counts as cap + 1, so such a unit never shares.
    The task function is a closure, so executors receive it by value.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        tote = 1
        load_w = 0
        load_v = 0
        for batch in batches:
            days = batch.column("_day").to_pylist()
            stores = batch.column("store_no").to_pylist()
            cats = batch.column("category").to_pylist()
            weights = batch.column("unit_weight_g").to_pylist()
            volumes = batch.column("volume_e7").to_pylist()
            qtys = batch.column("qty").to_pylist()
            rows = batch.num_rows
            out_t = [0] * rows
            out_k = [0] * rows
            out_c = [0] * rows
            out_n = [0] * rows
            out_m = [0] * rows
            for i in range(rows):
                key = (days[i], stores[i], cats[i])
                if key != current:
                    current, tote, load_w, load_v = key, 1, 0, 0
                w = weights[i]
                if w is None:
                    w = wcap + 1
                v = volumes[i]
                q = qtys[i]
                if load_w > wcap or load_v > vcap:
                    k = 0
                else:
                    k = min(q, (vcap - load_v) // v)
                    if w > 0:
                        k = min(k, (wcap - load_w) // w)
                out_t[i] = tote
                out_k[i] = k
                rest = q - k
                if rest == 0:
                    load_w += q * w
                    load_v += q * v
                    continue
                per = vcap // v
                if w > 0:
                    per = min(per, wcap // w)
                per = max(1, per)
                fresh = (rest + per - 1) // per
                last = rest - (fresh - 1) * per
                out_c[i], out_n[i], out_m[i] = per, fresh, last
                tote += fresh
                load_w, load_v = last * w, last * v
            for name, values in (("_open", out_t), ("_k", out_k), ("_per", out_c),
                                 ("_fresh", out_n), ("_last", out_m)):
                batch = batch.append_column(name, pa.array(values, pa.int32()))
            yield batch

    return run


def _with_fields(schema: StructType, names: list[str]) -> StructType:
    return StructType(list(schema.fields) + [StructField(n, IntegerType(), True) for n in names])


def pack_totes(packable: DataFrame, profile: str | ToteProfile = "1",
               num_partitions: int | None = None) -> DataFrame:
    """Allocate the units of packable lines to numbered totes, exactly, per group.

    Input: packable lines with ``line_id``, the group columns, ``loc``, ``zone``,
    ``unit_weight_g``, ``volume_e7`` (> 0) and ``qty``; other columns pass
    through. Output: one row per (line, tote) with ``tote_no`` and ``units`` > 0;
    per line the units sum to ``qty``. Tote 1 stays empty when a group's first
    unit does not fit an empty tote.
    """
    p = tote_profile(profile)
    wcap, vcap = p.weight_cap_g, p.volume_cap_e7
    prepared = _sorted_groups(packable.withColumn("_day", F.unix_date("work_date")), num_partitions)
    schema = _with_fields(prepared.schema, ["_open", "_k", "_per", "_fresh", "_last"])
    runs = prepared.mapInArrow(_line_runs(wcap, vcap), schema)
    step = F.explode(F.sequence(F.when(F.col("_k") > 0, 0).otherwise(1), F.col("_fresh")))
    expanded = runs.select("*", step.alias("_j"))
    units = (F.when(F.col("_j") == 0, F.col("_k"))
             .when(F.col("_j") < F.col("_fresh"), F.col("_per"))
             .otherwise(F.col("_last")))
    return (expanded
            .withColumns({"tote_no": (F.col("_open") + F.col("_j")).cast("int"), "units": units.cast("int")})
            .drop("_day", "_open", "_k", "_per", "_fresh", "_last", "_j"))


def _unit_steps(wcap_kg: float, vcap: float):
    """Unit-by-unit packing with double running loads, added one unit at a time.

    The task function is a closure, so executors receive it by value.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        tote = 1
        load_w = 0.0
        load_v = 0.0
        holds_null = False
        for batch in batches:
            days = batch.column("_day").to_pylist()
            stores = batch.column("store_no").to_pylist()
            cats = batch.column("category").to_pylist()
            weights = batch.column("unit_weight_g").to_pylist()
            volumes = batch.column("volume_e7").to_pylist()
            qtys = batch.column("qty").to_pylist()
            take, totes, units = [], [], []
            for i in range(batch.num_rows):
                key = (days[i], stores[i], cats[i])
                if key != current:
                    current, tote, load_w, load_v, holds_null = key, 1, 0.0, 0.0, False
                w = None if weights[i] is None else weights[i] / 1000.0
                v = volumes[i] / 10000000.0
                run_tote, run_units = tote, 0
                for _ in range(qtys[i]):
                    if not holds_null and w is not None and load_w + w <= wcap_kg and load_v + v <= vcap:
                        load_w = load_w + w
                        load_v = load_v + v
                    else:
                        tote += 1
                        holds_null = w is None
                        load_w = 0.0 if w is None else 0.0 + w
                        load_v = 0.0 + v
                    if tote != run_tote:
                        if run_units:
                            take.append(i)
                            totes.append(run_tote)
                            units.append(run_units)
                        run_tote, run_units = tote, 0
                    run_units += 1
                if run_units:
                    take.append(i)
                    totes.append(run_tote)
                    units.append(run_units)
            out = batch.take(pa.array(take, pa.int64()))
            out = out.append_column("tote_no", pa.array(totes, pa.int32()))
            out = out.append_column("units", pa.array(units, pa.int32()))
            yield out

    return run


def pack_totes_float(packable: DataFrame, profile: str | ToteProfile = "1",
                     num_partitions: int | None = None) -> DataFrame:
    """As ``pack_totes`` but with double-precision running loads added one unit at a time.

    Matches float-based packers where drift makes an exact fill spill (twenty
    units of 0.00175 need two small totes).
    """
    p = tote_profile(profile)
    prepared = _sorted_groups(packable.withColumn("_day", F.unix_date("work_date")), num_partitions)
    schema = _with_fields(prepared.schema, ["tote_no", "units"])
    return (prepared.mapInArrow(_unit_steps(p.weight_cap_kg, p.volume_cap), schema)
            .drop("_day"))


def oversize_units(packable: DataFrame, profile: str | ToteProfile = "1") -> DataFrame:
    """Packable lines whose single unit has no weight or breaks a cap, with the caps used."""
    p = tote_profile(profile)
    heavy = F.col("unit_weight_g") > p.weight_cap_g
    bulky = F.col("volume_e7") > p.volume_cap_e7
    reason = (F.when(F.col("unit_weight_g").isNull(), F.lit("no_weight"))
              .when(heavy & bulky, F.lit("weight_and_volume"))
              .when(heavy, F.lit("weight"))
              .when(bulky, F.lit("volume")))
    return (packable
            .withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("line_id", F.col("unit_weight_g").alias("weight_g"), "volume_e7", "qty",
                    F.lit(p.weight_cap_g).cast("bigint").alias("weight_cap_g"),
                    F.lit(p.volume_cap_e7).cast("bigint").alias("volume_cap_e7"),
                    "reason"))
