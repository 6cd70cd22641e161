"""CSV export in the report tool's value formats.

Values are rendered to strings by type before writing: NULL stays NULL (an
empty field), booleans are 1/0, timestamps ``yyyy-MM-dd HH:mm:ss.SSS``,
binary ``0x`` + upper-case hex, numbers in plain decimal. The writer quotes a
field only when it holds a comma, a double quote, CR or LF (quotes doubled),
never trims, and writes UTF-8 without a byte-order mark. Outputs are written
in overwrite mode, so a rerun after a stop replaces partial files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
DATE_FORMAT = "yyyy-MM-dd"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _without_exponent(text: Column) -> Column:
    """A printed number with its decimal point where the exponent puts it, digit by digit."""
    sign, whole, rest, power = (F.regexp_extract(text, r"^(-?)(\d+)\.(\d+)E(-?\d+)$", i) for i in range(1, 5))
    rest, power = F.rtrim(rest, F.lit("0")), power.cast("int")
    moved = (F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), whole, rest))
             .when(power >= F.length(rest), F.concat(whole, F.rpad(rest, power, "0")))
             .otherwise(F.concat(whole, rest.substr(F.lit(1), power), F.lit("."), rest.substr(power + 1, F.length(rest)))))
    return F.when(text.contains("E"), F.concat(sign, moved)).otherwise(text)


def printed(c: Column, dtype: T.DataType) -> Column:
    """The report tool's text for a value of ``dtype`` (NULL stays NULL)."""
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_FORMAT)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, DATE_FORMAT)
    if isinstance(dtype, T.BinaryType):
        return F.when(c.isNotNull(), F.concat(F.lit("0x"), F.upper(F.hex(c))))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _without_exponent(c.cast("string"))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def as_text(df: DataFrame, headers: dict[str, str] | None = None) -> DataFrame:
    """Every column rendered to text. Display headers rename columns and set their order."""
    headers = headers or {}
    place = {name: i for i, name in enumerate(headers)}
    fields = sorted(df.schema.fields, key=lambda f: place.get(f.name, len(place)))
    return df.select(*[printed(F.col(f"`{f.name}`"), f.dataType).alias(headers.get(f.name, f.name)) for f in fields])


def _options(columns: list[str]) -> dict[str, str]:
    """A lone column writes an empty value as ``""``, since readers skip blank lines."""
    return {**CSV_OPTIONS, "emptyValue": '""', "nullValue": '""'} if len(columns) == 1 else CSV_OPTIONS


def export_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None,
               single_file: bool = False) -> None:
    """Writes ``df`` as CSV to the folder ``path``, replacing earlier output.

    ``single_file`` writes one part file (in the frame's order), for reports
    read by a desktop tool; otherwise every partition writes its own part.
    """
    out = as_text(df, headers)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_options(out.columns)).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads a CSV output back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def write_chunked(df: DataFrame, path: str, chunk_col: str = "chunk") -> None:
    """One CSV output per distinct ``chunk_col`` value (empty chunks write nothing).

    Rows are rebalanced, so a small chunk is one file and a large one several of even size.
    """
    text = df.select(*[printed(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
                       for f in df.schema.fields if f.name != chunk_col], F.col(chunk_col))
    (text.hint("rebalance", chunk_col).write.mode("overwrite").partitionBy(chunk_col)
     .options(**_options(text.columns[:-1])).csv(path))
