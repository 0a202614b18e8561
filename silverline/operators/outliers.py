"""Values far from what their series showed in the days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def middle(values: Column) -> Column:
    """The median of an array without NULLs: the mean of the middle two where their number is even."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def unusual_values(
    series: DataFrame, keys: list[str], day: str = "day", value: str = "value",
    days: int = 28, least_values: int = 7, spreads: float = 5.0, share: float = 0.05,
) -> DataFrame:
    """Rows of ``series`` whose value is far from the median of the ``days`` before, with that median and its spread.

    The spread is the median distance of those values from their median, so
    neither moves much when several bad values come in a row. A value is
    reported if it is off by more than ``spreads`` times the spread and by more
    than ``share`` of the median. With fewer than ``least_values`` earlier
    values nothing is. A series has one value a day, so a window holds at most
    ``days`` of them.
    """
    before = Window.partitionBy(*keys).orderBy(F.unix_date(day)).rangeBetween(-days, -1)
    known = series.where(F.col(value).isNotNull()).withColumn("earlier", F.collect_list(value).over(before))
    judged = known.where(F.size("earlier") >= least_values).withColumn("expected", middle(F.col("earlier")))
    spread = middle(F.transform("earlier", lambda x: F.abs(x - F.col("expected"))))
    off = F.abs(F.col(value) - F.col("expected"))
    far = (off > spreads * F.col("spread")) & (off > share * F.abs("expected"))
    return judged.withColumn("spread", spread).where(far).drop("earlier")
