"""Pipeline that turns raw documents into token ids for model training.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns.

Every stage processes texts of any length without truncation and returns an empty DataFrame for
empty input. Extra columns are passed through regardless of name and may contain nulls. Duplicate
rows are processed identically by every stage except deduplication, which keeps one copy.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.decontamination import remove_contamination
from landfall.llm.near_duplicates import drop_near_duplicates
from landfall.llm.pieces import encode
from landfall.llm.pii.detector import train_default_detector, redact_pii
from landfall.llm.quality import filter_by_quality
from landfall.llm.queries import load_production_tokenizer
from landfall.llm.tables import read_corpus_table, read_documents
from landfall.runtime.folders import HadoopFolder
from landfall.runtime.workspace import new_folder_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, symbol-heavy or repetitive documents. Null and empty texts count as too short."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and one copy of identical rows.

    Texts with no words never count as near duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that contain nothing else.

    Null and empty texts contain no benchmark passages and are kept.
    """
    return _update_char_counts(
        remove_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null texts stay null."""
    redacted_text = redact_pii("text", train_default_detector(spark))
    return _update_char_counts(docs.withColumn("text", redacted_text))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``n_tokens``, overwriting any columns with those names.

    A null or empty text is encoded as just the BOS and EOS ids.
    """
    encoded = docs.withColumn("ids", encode("text", load_production_tokenizer())).drop(
        "text"
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus and return the tokenized documents.

    Each stage is checkpointed as Parquet in ``out_dir/<stage name>``, which the next stage reads.
    ``out_dir`` defaults to a new directory in the shared workspace. Rerunning with the same
    ``out_dir`` resumes after the last completed stage.
    """
    output_folder = HadoopFolder(spark, out_dir or new_folder_path(spark, "corpus"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{output_folder.uri()}/{name}"
        if not HadoopFolder(spark, path).exists():
            with output_folder.temporary_subfolder("_draft") as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
                output_folder.rename(f"{staging_dir}/{name}", name)
        docs = spark.read.parquet(path)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="folder that gets a table for each stage")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.corpus, arguments.out)
