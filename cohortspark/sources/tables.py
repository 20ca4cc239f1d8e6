"""Declared schemas of the study inputs and readers that apply them.

Inputs are read with a declared schema, never inferred, so a code such as
``00123`` stays a string.  Null tokens differ by table: the packed extract
and the value sets treat ``""`` and ``"NULL"`` as null, while demographics,
deliveries and crosswalks keep ``"NULL"`` as a real label (it is a join key
of both crosswalks).  As CSV, where every null is written as some text, only
``"NA"`` is null in those.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "trimester_rows": _schema(
        ("MyLUA_Index_PatientID", L), ("MyLua_OBEpisode_ID", S), ("trimester", I),
        ("Age_at_Trimester", I), ("DX_Codes", S), ("Meds_RXNORM", S), ("CPT_Codes", S),
        ("ObsrvtnData_Obsrvtn_Array", S), ("PHQ_Scrs", S), ("EPDS_Scrs", S),
        ("GAD_Scrs", S), ("Extract_DtTm", T.TimestampType())),
    "value_sets": _schema(("vsacname", S), ("codesystem", S), ("code", S), ("description", S)),
    "demographics": _schema(("MyLUA_Index_PatientID", L), ("MRTL_STS", S), ("p_race", S),
                            ("p_ethcty", S)),
    "deliveries": _schema(("MyLua_OBEpisode_ID", S), ("DLVRY_DT_YEAR", I), ("RH_STS", S),
                          ("DLVRY_METHOD", S), ("GEST_AGE_WKS", I)),
    "race_xwalk": _schema(("p_race", S), ("race", S)),
    "ethnicity_xwalk": _schema(("p_ethcty", S), ("hisp_latino_p", B)),
    "dx_categories": _schema(
        ("icd_10_cm_code", S), ("icd_10_cm_code_description", S),
        ("default_ccsr_category_ip", S), ("default_ccsr_category_description_ip", S),
        ("default_ccsr_category_op", S), ("default_ccsr_category_description_op", S),
        *[(f"ccsr_category_{i}", S) for i in range(1, 7)],
        *[(f"ccsr_category_{i}_description", S) for i in range(1, 7)]),
    "episode_predictions": _schema(
        ("trimester", I), ("patient_id", L), ("patient_episode", L), ("predicted_prob", D),
        ("predicted_boolean", I), ("actual_boolean", B)),
    "lasso_assessments": _schema(("trimester", I), ("trial", I), ("vari", S), ("val", D)),
    "lasso_coefficients": _schema(("trimester", I), ("trial", I), ("feature", S),
                                  ("coefficient", D)),
}

# Tables whose text columns treat "" and "NULL" as null.
BLANK_NULL_TABLES = ("trimester_rows", "value_sets")
BLANK_TOKENS = ("", "NULL")
# What stands for null in the CSV files of all other tables.
CSV_TOKENS = ("NA",)


def null_tokens(column: Column | str, tokens=BLANK_TOKENS) -> Column:
    """The column with every listed token replaced by null."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(~c.isin(*tokens), c)


def apply_null_tokens(df: DataFrame, tokens=BLANK_TOKENS, columns=None) -> DataFrame:
    """Applies ``null_tokens`` to the listed (default: all string) columns."""
    names = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({n: null_tokens(n, tokens) for n in names})


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base, f"{name}.{fmt}")


def files_version(spark: SparkSession, base: str, names) -> int:
    """A number that changes when a file of the named tables does.  Only the
    files' paths, sizes and times are read."""
    files = spark.read.format("binaryFile").load([table_path(base, name) for name in names])
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def table_bytes(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> int:
    """Size of a table's files.  None of them is opened."""
    files = spark.read.format("binaryFile").load(table_path(base, name, fmt))
    return files.agg(F.sum("length")).first()[0] or 0


def read_table(spark: SparkSession, base: str, name: str, columns=None,
               tokens: bool = True, fmt: str = "parquet") -> DataFrame:
    """Reads input ``name`` under ``base`` with its declared schema.

    Only ``columns`` are projected, so Parquet reads no other column.  Null
    tokens apply to the tables that use them when ``tokens`` is true.
    """
    if fmt == "csv":
        df = read_csv(spark, table_path(base, name, fmt), SCHEMAS[name],
                      BLANK_TOKENS if name in BLANK_NULL_TABLES else CSV_TOKENS)
        return df if columns is None else df.select(*columns)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    if columns is not None:
        df = df.select(*columns)
    if tokens and name in BLANK_NULL_TABLES:
        df = apply_null_tokens(df)
    return df


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             tokens=BLANK_TOKENS) -> DataFrame:
    """Reads a CSV with a header as text, makes the file's null tokens null and
    casts each column to the declared type (bad values become null).

    Quoted text may hold commas, line breaks and doubled quotes, and keeps its
    outer spaces.  An empty field is empty text unless ``tokens`` has it."""
    raw = (spark.read.options(header=True, quote='"', escape='"', multiLine=True)
           .csv(path, schema=T.StructType([T.StructField(f.name, S) for f in schema.fields])))
    # The reader gives null for an empty field and for no other.
    filled = raw.select([F.coalesce(f"`{f.name}`", F.lit("")).alias(f.name) for f in schema.fields])
    return filled.select([null_tokens(f.name, tokens).try_cast(f.dataType).alias(f.name)
                          for f in schema.fields])
