"""Reports that run each operator on a corpus directory with its production settings.

The reports contain counts and digests instead of full texts, so that two runs, or two
implementations, can be compared row by row.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.chat_layouts import parse_chat_record
from landfall.llm.chat_template import audit_conversations, format_chat
from landfall.llm.decontamination import find_contamination
from landfall.llm.near_duplicates import find_near_duplicate_groups
from landfall.llm.piece_model import PieceModel, load_piece_model
from landfall.llm.pieces import round_trip
from landfall.llm.pii.candidates import HIGH_CONFIDENCE_GENERATORS
from landfall.llm.pii.detector import train_default_detector, find_pii_spans
from landfall.llm.quality import QualityRules, compute_quality_metrics
from landfall.llm.repeats import find_repeats
from landfall.llm.secret_scan import CORE_RULES, find_secret_spans
from landfall.llm.tables import read_corpus_table, read_documents
from landfall.llm.toxicity import score_toxicity, train_toxicity
from landfall.llm.url_filter import UrlRule, classify_urls, url_path
from landfall.operators.joins import join_by_id, lookup
from landfall.runtime.sizes import measured_checkpoint

TOKENIZER_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# DuckDB SQL equivalent of the rule-based part of :func:`url_report`.
URL_RULES_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, l.host, l.path, r.host || r.path AS rule, r.verdict
FROM located l
LEFT JOIN rules r ON ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def load_production_tokenizer(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the model from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env variable."""
    return load_piece_model(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts for the high-confidence kinds, and all spans."""
    spans = find_pii_spans("text", train_default_detector(spark))
    return _build_span_report(
        spark,
        data_dir,
        spans,
        [generator.kind for generator in HIGH_CONFIDENCE_GENERATORS],
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts for the core rules, and all spans."""
    return _build_span_report(
        spark, data_dir, find_secret_spans("text"), [rule.kind for rule in CORE_RULES]
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    round_trip_col = round_trip("text", load_production_tokenizer(tokenizer_dir))
    encoded_df = read_documents(spark, data_dir).select(
        "doc_id", round_trip_col.alias("trip")
    )
    return encoded_df.select(
        "doc_id",
        F.expr("length(trip.packed) div 4").alias("n_tokens"),
        F.sha2("trip.packed", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules."""
    rules, metrics = QualityRules(), F.col("measures")
    metrics_df = read_documents(spark, data_dir).select(
        "doc_id", compute_quality_metrics("text", rules).alias("measures")
    )
    metric_names = metrics_df.schema["measures"].dataType.names
    return metrics_df.select(
        "doc_id",
        *(f"measures.{name}" for name in metric_names if not name.endswith("_share")),
        rules.fails_outright(metrics).alias("base_failed"),
        rules.keeps(metrics).alias("kept"),
        *(f"measures.{name}" for name in metric_names if name.endswith("_share")),
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, the matching rule, and the host's reputation.

    The first number in a page's path is its document id. If that document is labelled low quality
    or toxic, the page counts as bad.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labels_by_doc = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    is_bad = F.bool_or(F.greatest(F.col("quality") == 0, F.col("toxic") == 1)).alias(
        "is_bad"
    )
    doc_id = (
        F.regexp_extract(url_path("url"), "/([0-9]+)", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    pages_with_doc_id = pages.select("*", doc_id)
    labelled_pages = lookup(
        pages_with_doc_id,
        labels_by_doc.agg(is_bad),
        ["doc_id"],
        spread_by=["page_id"],
        how="inner",
    )
    return classify_urls(pages, labelled_pages, URL_RULES).select(
        "page_id", "judgement.*"
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, and the digest of the remainder."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return find_repeats(documents).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("repeats.kept")).alias("n_removed"),
        F.size("repeats.spans").cast("long").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shingle count and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether it reaches ``TOXICITY_THRESHOLD``.

    A third of the ids are held out from training so they can be used to evaluate the model.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    labels = labels.select("doc_id", (F.col("toxic") == 1).alias("is_toxic"))
    train_df = join_by_id(
        documents, measured_checkpoint(labels, range_of="doc_id"), "doc_id"
    )
    scored_df = score_toxicity(documents, train_toxicity(train_df)).select(
        "doc_id", is_held_out.alias("held_out"), F.col("toxicity").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )


def chat_report(records: DataFrame) -> DataFrame:
    """Format JSON records of any supported layout, and hash each conversation after a round trip.

    Each row has a ``conv_id``, a ``record``, and a ``part`` that orders a conversation's records.
    Only conversations with multiple records are grouped by a shuffle.
    """
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = records.select(F.struct("conv_id").alias("key"), "part", "record")
    multipart_keys = measured_checkpoint(
        keyed_df.groupBy("key").count().where("count > 1").select("key")
    )

    def audit_subset(how: str, in_parts: bool) -> DataFrame:
        formatted = format_chat(parse_chat_record("record")["turns"]).alias("formatted")
        subset_df = lookup(
            keyed_df, multipart_keys, ["key"], spread_by=["part"], how=how
        )
        parts = subset_df.select("key.conv_id", "part", formatted).select(
            "*", "formatted.*"
        )
        return audit_conversations(parts, in_parts=in_parts)

    return audit_subset("left_anti", in_parts=False).union(
        audit_subset("left_semi", in_parts=True)
    )


def _build_span_report(
    spark: SparkSession, data_dir: str, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans_col: Column | str) -> Column:
        entries = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    spans_df = read_documents(spark, data_dir).select("doc_id", spans.alias("spans"))
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
