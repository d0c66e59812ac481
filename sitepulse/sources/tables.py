"""Table readers.

A table named ``name`` lives at ``<data_dir>/<name>.parquet``, either one file
or a folder of part files.  Batch reads pass the declared schema so Spark
prunes nested columns and pushes filters into the Parquet scan; stream reads
use the same schema, as Structured Streaming requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitepulse.schemas import SENSOR_DOCS, TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of the table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one table under its declared schema."""
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def load_sensor_docs(spark: SparkSession, path: str, format: str = "parquet",
                     schema: StructType = SENSOR_DOCS, **options) -> DataFrame:
    """Load stored device event documents under the declared schema.

    Every stored row comes back as it is: repeats stay, a deleted document
    keeps a null ``value``, NaN and infinities keep their values.  For text
    formats the read fails on a row that does not fit the schema
    (``mode=FAILFAST`` unless the caller passes another mode).
    """
    reader = spark.read.format(format).schema(schema)
    if format in ("json", "csv"):
        options.setdefault("mode", "FAILFAST")
    return reader.options(**options).load(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads names one file."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hadoop) and files.getFileStatus(hadoop).isFile()


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      schema: StructType | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of its files, in file order.

    A folder table is read as it is; a single-file table is read from its
    parent folder with a file-name filter, since a file stream source needs a
    folder.
    """
    schema = schema or TABLES[name]
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
