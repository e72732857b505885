"""File sources and sinks: CSV, text, ORC, Parquet and Hadoop SequenceFiles.

Writers take the save mode as an argument; ``compact_output`` controls how many files a write
produces.  CSV options are chosen so that a write followed by a read gives back the same values:
the empty string is written as ``""``, blanks are kept, and quotes inside values are doubled.
NULL is written as the token ``\\N`` (see ``NULL_TOKEN``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources import fs

# Options that make CSV lossless in both directions (see module docstring).  NULL is written as
# the token \N (Spark reads a quoted empty field as NULL when the NULL token is empty, so the
# token must not be empty); the empty string is written quoted ("") and read back as empty
# text.  Text that is \N itself gets a further backslash, which reading takes off again.
NULL_TOKEN = "\\N"
CSV_ROUND_TRIP_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**CSV_ROUND_TRIP_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_ROUND_TRIP_OPTIONS, "emptyValue": ""}

# Rows per CSV file; see ``csv_sink``.
ROWS_PER_FILE = 500_000

SAVE_MODES = ("overwrite", "append", "errorifexists", "ignore")


def attempt_folder(root: str, batch: str) -> str:
    """A new folder for one attempt at writing ``batch`` under ``root``.

    Writers that may be rerun for the same batch (a replayed stream micro-batch, a restarted
    job) write each attempt to its own folder and never replace an earlier one; readers take
    one finished attempt per batch (``read_attempts``).
    """
    # The "a" prefix keeps partition type inference from reading an id as a number.
    return f"{root.rstrip('/')}/{batch}/attempt=a{uuid.uuid4().hex}"


def read_attempts(spark: SparkSession, root: str, batch_levels: int = 1) -> DataFrame:
    """Rows written to attempt folders under ``root``, from one finished attempt per batch.

    A batch is named by ``batch_levels`` folders.  An attempt counts once Spark has marked it
    complete, so what a stopped write left behind is never read.
    """
    chosen: dict[str, str] = {}
    for marker in fs.glob(spark, f"{root.rstrip('/')}/{'*/' * batch_levels}attempt=*/_SUCCESS"):
        attempt = marker.rpartition("/")[0]
        chosen.setdefault(attempt.rpartition("/")[0], attempt)
    if not chosen:
        raise FileNotFoundError(f"no finished batch under {root}")
    return spark.read.option("basePath", root).parquet(*chosen.values()).drop("attempt")


def compact_output(df: DataFrame, n: int | None = None, shuffle: bool = False) -> DataFrame:
    """Set how many files a following write produces.

    ``n=None`` leaves Spark's parallel layout.  Without ``shuffle`` the partitions are merged in
    place (``coalesce``), which also narrows the stages before the write; with ``shuffle`` the
    upstream work stays parallel and only the final rows are moved into ``n`` partitions.
    """
    if n is None:
        return df
    return df.repartition(n) if shuffle else df.coalesce(n)


def csv_scan_raw(spark: SparkSession, folder: str, n_columns: int | None = None) -> DataFrame:
    """Headerless CSV files of ``folder`` as positional string columns ``_c0, _c1, ...``.

    Every field stays text; an empty field is NULL; quoted fields lose their quotes and keep
    commas.  Lines that are empty or hold only blanks and tabs give no row.  With ``n_columns``
    the first ``n_columns`` fields are returned (NULL where a line has fewer); otherwise Spark
    infers the width from the files.
    """
    if n_columns is None:
        return spark.read.option("mode", "PERMISSIVE").option("escape", '"').csv(folder)
    lines = text_scan(spark, folder)
    ddl = ", ".join(f"_c{i} STRING" for i in range(n_columns))
    parsed = lines.where(~F.col("value").rlike(r"^[ \t]*$")).select(
        F.from_csv("value", ddl, {"mode": "PERMISSIVE", "escape": '"'}).alias("r")
    )
    return parsed.select("r.*")


def csv_scan_typed(spark: SparkSession, path: str, schema: str, header: bool = False,
                   **options: str) -> DataFrame:
    """CSV files under a declared schema (Spark DDL); values that do not fit become NULL."""
    reader = spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE")
    for k, v in {"multiLine": "true", **CSV_READ_OPTIONS, **options}.items():
        reader = reader.option(k, v)
    escaped = r"^\\\\+N\z"
    return _text_columns(reader.csv(path), lambda c: F.when(c.rlike(escaped), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def _text_columns(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*(change(F.col(f"`{c}`")).alias(c) if t == "string" else F.col(f"`{c}`") for c, t in df.dtypes))


def csv_sink(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists",
             single_file: bool = False, **options: str) -> None:
    """Write ``df`` as CSV; values read back unchanged with ``csv_scan_typed``.

    Values may hold line breaks, so a file is read by one task; files are therefore kept to
    ``ROWS_PER_FILE`` rows unless a single one is asked for.
    """
    df = _text_columns(df, lambda c: F.when(c.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))
    writer = compact_output(df, 1 if single_file else None, shuffle=True).write.mode(mode)
    for k, v in {**CSV_WRITE_OPTIONS, **options}.items():
        writer = writer.option(k, v)
    writer = writer.option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
    writer.option("header", header).csv(path)


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line (``value``) of every file in ``folder``.

    Lines end at ``\\n`` only, so a carriage return or other control character inside a line is
    kept as text.
    """
    return spark.read.option("lineSep", "\n").text(folder)


def render_lines(df: DataFrame, sep: str = ",", null_token: str = "\\N") -> DataFrame:
    """Render every row as one text line: the columns as text joined by ``sep``, with NULL
    written as ``null_token`` so that it differs from empty text."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(null_token)) for c in df.columns]
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def text_sink(df: DataFrame, path: str, sep: str = ",", null_token: str = "\\N",
              mode: str = "errorifexists") -> None:
    """Write one line per row (see ``render_lines``); a single string column is written as is."""
    lines = df if df.columns == ["value"] else render_lines(df, sep, null_token)
    lines.write.mode(mode).option("lineSep", "\n").text(path)


def orc_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    if mode not in SAVE_MODES:
        raise ValueError(f"save mode must be one of {SAVE_MODES}, not {mode!r}")
    df.write.mode(mode).orc(path)


def orc_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def sequencefile_sink(df: DataFrame, column: str, path: str) -> None:
    """Store one column as Hadoop SequenceFile records with a NULL key and the text as value.

    SequenceFiles are only reachable through the RDD API; the rows pass through Python workers
    in batches, split into the DataFrame's partitions.
    """
    df.select(column).rdd.map(lambda row: (None, row[0])).saveAsSequenceFile(path)


def sequencefile_scan(spark: SparkSession, path: str) -> DataFrame:
    """Values of NULL-key text SequenceFiles as rows of ``value``; the key is never returned."""
    pairs = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.NullWritable", "org.apache.hadoop.io.Text"
    )
    return spark.createDataFrame(pairs.map(lambda kv: (kv[1],)), "value STRING")
