"""Publishing the ranked model as a table split into folders by first word.

A lookup for a context (w1, w2) then reads only the folder of w1 (partition
pruning).  Folder names come from ``first_word_folder``: short words are used
as they are (Spark escapes characters that are special in paths and
unescapes them on reading); words longer than 64 bytes, which would break
file-name length limits, use a 16-character prefix and a SHA-256 of the whole
word, so each distinct word still gets its own folder.  The exact ``w1`` is
also stored as a data column, so the table reads back with every word
unchanged.

A large vocabulary means very many small folders.  They lie in groups, by the
start of their names, so that a task lists a whole group of them; and a task
that reads the table takes many of their files.

Every rewrite is a new published version (see ``wordcast.sources.storage``),
so readers switch from the old table to the new one at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wordcast import schemas
from wordcast.plans.model import model_of_folder
from wordcast.plans.model_sql import MODEL_CTE
from wordcast.session import new_work_dir
from wordcast.sources import storage

FOLDER_COLUMN = "w1_folder"
GROUP_COLUMN = "w1_group"
# Two hexadecimal digits, so 256 groups.
GROUP_LENGTH = 2

PUBLISHED_MODEL = StructType(list(schemas.MODEL.fields) + [
    StructField(GROUP_COLUMN, StringType()), StructField(FOLDER_COLUMN, StringType())])


def first_word_folder(w1: Column) -> Column:
    """The folder value of a first word: its hash, which any file system can hold."""
    return F.sha2(w1, 256)


def publish_model_by_first_word(spark: SparkSession, model: DataFrame, root: str) -> str:
    """Write ``model`` as a new version partitioned by first word and publish it."""
    rows = model.select("w1", "w2", "w3", "prob", "rank",
                        first_word_folder(F.col("w1")).alias(FOLDER_COLUMN))
    rows = rows.withColumn(GROUP_COLUMN, F.left(FOLDER_COLUMN, F.lit(GROUP_LENGTH)))

    def write(folder: str) -> None:
        # Range-partition on (folder, w2): small folders share a task and get
        # one file each, while a hot first word is split over several tasks by
        # w2 ranges instead of landing in one.
        (rows.repartitionByRange(FOLDER_COLUMN, "w2")
         .write.partitionBy(GROUP_COLUMN, FOLDER_COLUMN).parquet(folder))

    return storage.publish_version(spark, root, write)


def read_published_model(spark: SparkSession, root: str) -> DataFrame:
    """The newest published model ``(w1, w2, w3, prob, rank)``."""
    folder = storage.latest_version(spark, root)
    if folder is None:
        return spark.createDataFrame([], schemas.MODEL)
    return storage.in_fewer_tasks(spark.read.schema(PUBLISHED_MODEL).parquet(folder))


def lookup_first_word(spark: SparkSession, root: str, w1: str) -> DataFrame:
    """Model rows of one first word, reading only its folder."""
    folder_value = spark.range(1).select(first_word_folder(F.lit(w1))).first()[0]
    return (read_published_model(spark, root)
            .where((F.col(FOLDER_COLUMN) == folder_value) & (F.col("w1") == w1))
            .select("w1", "w2", "w3", "prob", "rank"))


def write_model_by_first_word(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the model of the corpora by first word and read it back."""
    root = new_work_dir(spark, "model-by-first-word")
    publish_model_by_first_word(spark, model_of_folder(spark, folder), root)
    return read_published_model(spark, root).select("w1", "w2", "w3", "prob", "rank")


WRITE_MODEL_BY_FIRST_WORD_SQL = f"WITH {MODEL_CTE} SELECT w1, w2, w3, prob, rank FROM model"
