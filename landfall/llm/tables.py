"""Readers for the text corpus tables.

=================  ==========================================
``documents``      doc_id, text, lang, source, n_chars
``labels``         doc_id, quality (0 or 1), toxic (0 or 1)
``benchmark``      item_id, text
``pages``          page_id, url, html
``conversations``  conv_id, turn, role, text
=================  ==========================================
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.tables import ensure_parallelism, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned across cores even if it is a single small file."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return ensure_parallelism(documents, table_path(data_dir, "documents"))
