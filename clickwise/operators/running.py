"""Running totals in a global order without moving all rows to one task.

A plain ``Window.orderBy`` sends every row of a group to a single task.  Here the
input is range-partitioned on (group, order) keys, and the partitioned rows are
materialized with their partition's number.  Each partition then sums its own
rows, and a small table of per-partition totals (one row per partition and group)
supplies the offset of everything before it.  Both read the same materialized
rows, so they always agree on which partition a row belongs to.

Used for exact quantiles, frequency ranks of vocabularies and ROC AUC, always
on reduced inputs (counts per distinct value or score).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import ensure_checkpoint_dir, shuffle_partitions


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The copy lives in the shared checkpoint folder, so it survives the loss of
    an executor and every later reader sees exactly the same rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def running_total(
    df: DataFrame,
    value: str | Sequence[str],
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
    out: str | Sequence[str] = "running",
    total: str | Sequence[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = inclusive running sum of ``value`` in ``order_by`` order per group.

    ``order_by`` must be a total order within each group (ties would make the
    running value depend on row order).  With ``total`` set, the group's grand
    total is added as that column as well.  ``value``, ``out`` and ``total`` may
    be parallel lists to sum several columns in one pass.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    totals = None if total is None else ([total] if isinstance(total, str) else list(total))
    # Sampled range limits may differ from one run to the next, so the dealt rows are written once for both readers.
    n = num_partitions or shuffle_partitions(df.sparkSession)
    keys = [F.col(g) for g in group_by] + list(order_by)
    ranged = materialize(df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()))

    local_w = (
        Window.partitionBy("_part", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select(
        "*", *[F.sum(v).over(local_w).alias(f"_local{i}") for i, v in enumerate(values)]
    )

    per_part = ranged.groupBy("_part", *group_by).agg(
        *[F.sum(v).alias(f"_ptotal{i}") for i, v in enumerate(values)]
    )
    before_w = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole_w = Window.partitionBy(*group_by)
    cols = [F.col("_part"), *[F.col(g) for g in group_by]]
    for i in range(len(values)):
        cols.append(F.coalesce(F.sum(f"_ptotal{i}").over(before_w), F.lit(0)).alias(f"_offset{i}"))
        if totals:
            cols.append(F.sum(f"_ptotal{i}").over(whole_w).alias(totals[i]))
    offsets = per_part.select(*cols)

    cond = [local["_part"] == offsets["_part"]] + [
        local[g].eqNullSafe(offsets[g]) for g in group_by
    ]
    joined = local.join(offsets, cond, "inner")
    hidden = {"_part", *[f"_local{i}" for i in range(len(values))]}
    keep = [local[c] for c in local.columns if c not in hidden]
    extra = [(local[f"_local{i}"] + offsets[f"_offset{i}"]).alias(outs[i]) for i in range(len(values))]
    if totals:
        extra += [offsets[t] for t in totals]
    return joined.select(*keep, *extra)
