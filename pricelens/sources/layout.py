"""Files ordered along a space-filling curve, so that filters on any of several columns skip most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize, task_count

# Each column is divided into 2^BITS ranges of about equally many rows.
BITS = 12


def _places(values: DataFrame, column: str, width: int) -> DataFrame:
    """Each value of a column with its range's number, the bits `width` places apart.

    Read to base 2^width, a binary number's digits move that far apart.
    """
    counts = values.groupBy(column).agg(F.sum("count").alias("n"))
    up_to = Window.orderBy(F.col(column).asc_nulls_first())
    middle = (F.sum("n").over(up_to) - F.col("n") / 2) / F.sum("n").over(Window.partitionBy())
    spread = F.conv(F.bin(F.floor(middle * 2**BITS)), 2**width, 10).cast("long")
    return counts.select(F.col(column).alias(f"{column}_is"), spread.alias("place"))


def write_clustered(df: DataFrame, path: str, columns: list[str], files: int | None = None,
                    unique: list[str] | None = None) -> None:
    """Write `df` as Parquet in Z-order of up to five columns; Spark's scans then skip by their ranges.

    The columns' different values are ranked in one task each, so columns such as dates and
    categories are meant, not row ids. A value that very many rows share is spread over several
    files by the other columns. `files` fixes their number; otherwise their size decides.

    With `unique`, rows equal in these columns are copies and written once, without these columns.
    Copies lie at the same place, so the shuffle that clusters the rows also brings them together.
    """
    values = materialize(df.groupBy(*columns).count(), df.sparkSession, "clustering-values")
    rows, position = df.select(F.struct("*").alias("row")), F.lit(0).cast("long")
    for i, c in enumerate(columns):
        places = _places(values, c, len(columns)).withColumnRenamed("place", f"place_{i}")
        rows = rows.join(places, F.col(f"row.{c}").eqNullSafe(F.col(f"{c}_is"))).drop(f"{c}_is")
        position = position + F.col(f"place_{i}") * 2**i
    placed = rows.select("row", position.alias("position"))
    if unique:
        rows = placed.select("position", *[F.col(f"row.{c}").alias(f"id_{i}") for i, c in enumerate(unique)], F.col("row").dropFields(*unique).alias("row"))
        keys = [c for c in rows.columns if c != "row"]
        once = rows.repartitionByRange(files or task_count(df.sparkSession), *keys).groupBy(*keys).agg(F.first("row").alias("row"))
        once.sortWithinPartitions(*keys).select("row.*").write.mode("error").parquet(path)
        return
    # Rows of one position may still be many; their hash divides them.
    ranges = ["position", F.xxhash64("row")]
    spread = placed.repartitionByRange(files, *ranges) if files else placed.repartitionByRange(*ranges)
    spread.sortWithinPartitions("position").select("row.*").write.mode("error").parquet(path)
