"""Aligned fixed-width text tables.

Each column is as wide as the longest of its header, its printed values and 1
character. The output is the header line, a line of dashes, then one line per
row in the given order, cells padded and joined by one space. NULL prints
``NULL``; tab, CR and LF inside values become spaces.

Widths come from one aggregate (one row, one value per column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import controls_to_spaces
from fleetlens.operators.numbering import numbered
from fleetlens.sinks.csv import printed


def cell_text(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.coalesce(controls_to_spaces(printed(F.col(f"`{f.name}`"), f.dataType)), F.lit("NULL"))
        .alias(f.name) for f in df.schema.fields])


def fixed_width_lines(df: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """(line_no, text) of the table: header, dashes, then rows in ``order``.

    ``order`` refers to the columns of ``df`` (typed values, not their text).
    """
    cols = df.columns
    texts = cell_text(df)
    lens = texts.agg(*[F.max(F.length(F.col(f"`{c}`"))).alias(f"w{i}") for i, c in enumerate(cols)])
    row = lens.first()
    widths = [max(len(c), row[f"w{i}"] or 0, 1) for i, c in enumerate(cols)]
    header = " ".join(c.ljust(w) for c, w in zip(cols, widths))
    dashes = " ".join("-" * w for w in widths)
    cell = {f.name: F.coalesce(controls_to_spaces(printed(F.col(f"`{f.name}`"), f.dataType)),
                               F.lit("NULL")) for f in df.schema.fields}
    line = F.concat_ws(" ", *[F.rpad(cell[c], w, " ") for c, w in zip(cols, widths)])
    body = df.withColumn("_text", line)
    lines = numbered(body, order or [], "line_no", first=3).select("line_no", F.col("_text").alias("text"))
    head = df.sparkSession.createDataFrame([(1, header), (2, dashes)], "line_no long, text string")
    return head.unionByName(lines)


def export_fixed_width(df: DataFrame, path: str, order: list[Column] | None = None) -> DataFrame:
    """Writes the table as text to the folder ``path`` (replacing it); returns its lines.

    Tasks write ranges of lines in parallel: the part files, read in the order of their names, give the
    table. A small table has one part.
    """
    lines = fixed_width_lines(df, order)
    lines.orderBy("line_no").select("text").write.mode("overwrite").text(path)
    return lines
