"""Running totals over groups of any size.

Rows are dealt to tasks by ranges of group and order, so a group that holds most rows spans many tasks.
Each range counts for itself and is shifted by the totals of the group's earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betaweave.session import stable


def running_totals(rows: DataFrame, group: str, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add to each row the totals of some whole numbers over its group, up to and with the row itself.

    ``order`` must tell the rows of a group apart. A null group is a group of its own.
    """
    names = list(totals)
    dealt = rows.withColumns(totals).repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id())
    dealt = stable(dealt)
    sums = dealt.groupBy(F.col("_range").alias("_r"), F.col(group).alias("_g")).agg(*(F.sum(name).alias(f"_{name}") for name in names))
    # A row for each range and group.
    earlier = Window.partitionBy("_g").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_r", "_g", *(F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in names))
    inside = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dealt = dealt.withColumns({name: F.sum(name).over(inside) for name in names})
    dealt = dealt.join(sums, (F.col("_range") == F.col("_r")) & F.col(group).eqNullSafe(F.col("_g")))
    return dealt.withColumns({name: F.col(name) + F.col(f"_{name}") for name in names}).select(*rows.columns, *names)
