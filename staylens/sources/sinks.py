"""Writers for result tables.

Results are written by the executors as folders of part files, never
gathered on the driver. Comma-separated output quotes fields that need it,
so every line keeps its column count, and keeps leading and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` as a comma-separated folder.

    Array columns are rendered as ``{a,b}``; other complex types are refused.
    Text containing a comma, quote or line break is quoted.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.ArrayType):
            c = F.concat(F.lit("{"), F.array_join(c.cast("array<string>"), ","), F.lit("}"))
        elif isinstance(field.dataType, (T.StructType, T.MapType)):
            raise ValueError(f"column {field.name} cannot be written as CSV")
        cols.append(c.alias(field.name))
    (
        df.select(*cols)
        .write.mode(mode)
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quoteAll", False)
        .option("escape", '"')
        .csv(path)
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def plain_decimal(c: str, scale: int = 2) -> F.Column:
    """A double as a decimal rounded to ``scale`` places, printed without exponent."""
    return F.col(c).cast(f"decimal(38,{scale})").alias(c)
