"""Catalog of clinical tables read from one folder.

Each table is read lazily under its declared schema; Catalyst prunes the
columns a job does not use and pushes filters into the Parquet scan. A
missing table or column is an error that names it. ``typed`` tables carry
parsed TIMESTAMP_NTZ columns in place of time texts (bad text is NULL) and
keep every other column, including the ``row_ord`` feed position.
"""

from __future__ import annotations

import csv
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from intensiva.functions.timeparse import parse_time_text
from intensiva.sources.schemas import RAW_SCHEMAS, TIME_TEXT_COLUMNS
from intensiva.sources.versioned import file_stamps, path_exists


class MissingInputError(ValueError):
    """A required table or column is absent from the input folder."""


def _table_path(spark: SparkSession, folder: str, name: str, fmt: str) -> str:
    for candidate in (f"{folder}/{name}.{fmt}", f"{folder}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    raise MissingInputError(f"table {name!r} not found in {folder}")


def _csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files of ``path`` by their column names; reads one line of each file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    found: dict[tuple[str, ...], list[str]] = {}
    for file, _, size in file_stamps(spark, path):
        place = jvm.org.apache.hadoop.fs.Path(file)
        if not size or place.getName().startswith(("_", ".")):
            continue
        stream, codec = place.getFileSystem(conf).open(place), codecs.getCodec(place)
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"))
        header = lines.readLine()
        lines.close()
        found.setdefault(tuple(next(csv.reader([header.lstrip("\ufeff")]))), []).append(file)
    return found


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all files of ``path`` as text, with their file, split and place in it.

    Each file's own header names its columns, in whatever order they are.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
             F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_row")]
    parts = [spark.read.csv(files, header=True, inferSchema=False, escape='"', multiLine=True).select("*", *place)
             for files in _csv_headers(spark, path).values()]
    if not parts:
        raise MissingInputError(f"no CSV file with a header in {path}")
    for part in parts[1:]:
        if set(part.columns) != set(parts[0].columns):
            odd = ", ".join(sorted(set(part.columns) ^ set(parts[0].columns)))
            raise MissingInputError(f"files of {path} differ in column(s) {odd}, such as {part.inputFiles()[0]}")
    return reduce(DataFrame.unionByName, parts)


def _with_file_order(rows: DataFrame) -> DataFrame:
    """``rows`` with ``row_ord`` in the order of their files and of the rows in them.

    Each split of a file gets a number by its place; only one row per split is
    ranked, and a split has fewer than 2^33 rows. These few numbers go to the
    rows, which stay where they are read.
    """
    numbers = rows.select("_file", "_start").distinct().withColumn(
        "_split", F.row_number().over(Window.orderBy("_file", "_start")).cast("long"))
    return (rows.join(F.broadcast(numbers), ["_file", "_start"])
            .withColumn("row_ord", F.col("_split") * (1 << 33) + F.col("_row")).drop("_split"))


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table as delivered, under its declared schema.

    Columns are bound by name, never by position, in each file. Parquet is read with its
    own footer types and cast; CSV is read as text and cast, so a value
    that does not fit its type becomes NULL instead of failing the job.
    Texts in CSV may hold line breaks, so each file is read by one task; large
    tables should come in several files, which follow each other by name.
    Floating NaN is treated as missing.
    """
    schema = RAW_SCHEMAS[name]
    path = _table_path(spark, folder, name, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = _read_csv(spark, path)
        if "row_ord" in schema.fieldNames() and "row_ord" not in df.columns:
            df = _with_file_order(df)
        df = df.drop("_file", "_start", "_row")
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingInputError(f"table {name!r} lacks column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if dict(df.dtypes)[field.name] != field.dataType.simpleString():
            c = c.try_cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def type_table(name: str, raw: DataFrame) -> DataFrame:
    """Parse the time texts of ``raw`` in place; already typed columns pass."""
    times = TIME_TEXT_COLUMNS.get(name, {})
    if not times:
        return raw
    dtypes = dict(raw.dtypes)
    return raw.withColumns({
        col: parse_time_text(col, form)
        for col, form in times.items() if dtypes[col] == "string"
    })


class ClinicalTables:
    """Lazy access to the nine clinical tables of one folder.

    ``tables.admissions`` is the typed table; ``tables.raw("admissions")``
    the table as delivered. Reads are plans, not data: nothing is scanned
    until a job runs.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name, self.fmt)

    def typed(self, name: str) -> DataFrame:
        return type_table(name, self.raw(name))

    @cached_property
    def patients(self) -> DataFrame:
        return self.typed("patients")

    @cached_property
    def admissions(self) -> DataFrame:
        return self.typed("admissions")

    @cached_property
    def icustays(self) -> DataFrame:
        return self.typed("icustays")

    @cached_property
    def d_icd_diagnoses(self) -> DataFrame:
        return self.typed("d_icd_diagnoses")

    @cached_property
    def diagnoses_icd(self) -> DataFrame:
        return self.typed("diagnoses_icd")

    @cached_property
    def prescriptions(self) -> DataFrame:
        return self.typed("prescriptions")

    @cached_property
    def procedureevents(self) -> DataFrame:
        return self.typed("procedureevents")

    @cached_property
    def labevents(self) -> DataFrame:
        return self.typed("labevents")

    @cached_property
    def chartevents(self) -> DataFrame:
        return self.typed("chartevents")


def clinical_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> ClinicalTables:
    """Open the clinical tables stored in ``folder``."""
    return ClinicalTables(spark, folder, fmt)
