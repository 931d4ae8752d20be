"""Reader for the corpus tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.files import FileSystemClient

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "embeddings": ("vec_id", "embedding", "label"),
    "labels": ("doc_id", "quality", "toxic"),
    "pages": ("page_id", "url", "html"),
}

ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory.

    A single file no larger than a row group is not splittable, so it is repartitioned to use all cores.
    """
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.parquet(path).select(*TABLE_COLUMNS[table_name])
    file_status = FileSystemClient(spark, path).entry(path)
    if file_status.is_folder or file_status.size > ROW_GROUP_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)
