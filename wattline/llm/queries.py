"""Predefined queries that apply each corpus operator to all documents in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import tables
from wattline.llm.columns import is_held_out
from wattline.llm.exact_dedup import exact_duplicates
from wattline.llm.language_model import score_documents, train_language_model
from wattline.llm.line_dedup import remove_boilerplate
from wattline.llm.mixing import standard_mix
from wattline.llm.packing import pack_batches
from wattline.llm.personal_data import RECOGNIZERS, find_personal_data
from wattline.llm.quality_classifier import classify_quality, train_classifier
from wattline.llm.quality_rules import apply_quality_rules, learn_quality_rules
from wattline.llm.repeated_passages import remove_repeated_passages
from wattline.llm.simhash import near_duplicates

CLASSIFIER_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources."""
    cleaned_df = remove_boilerplate(tables.documents(spark, folder))
    return cleaned_df.select(
        "doc_id", "text", "n_lines", F.size("removed_lines").alias("n_removed_lines")
    )


LINE_DEDUP_SQL = """
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, source, text, string_split(text, chr(10)) AS lines
    FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT row, doc_id, source, text = '' OR text IS NULL AS is_empty,
                 unnest(coalesce(lines, [NULL])) AS line,
                 generate_subscripts(coalesce(lines, [NULL]), 1) AS line_no FROM split)),
judged AS (
    SELECT *, coalesce(bare, '') <> ''
              AND count(DISTINCT [source]) OVER (PARTITION BY bare) >= 10 AS goes
    FROM lines)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')
       END AS text,
       (count(*) FILTER (NOT is_empty))::INT AS n_lines,
       (count(*) FILTER (goes))::INT AS n_removed_lines
FROM judged GROUP BY row, doc_id
"""


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    documents = tables.documents(spark, folder)
    held_out = is_held_out(CLASSIFIER_FOLDS)
    model = train_classifier(documents, tables.labels(spark, folder).filter(~held_out))
    scored_df = classify_quality(documents, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest for the base kinds."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return find_personal_data(tables.documents(spark, folder)).select(
        "doc_id",
        *(
            count_spans(rec.kind).alias(f"n_{rec.kind}")
            for rec in RECOGNIZERS
            if rec.base
        ),
        F.sha2(format_spans(F.filter("spans", lambda s: s["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text's log10 probability under a recurrent model trained on an 80% split."""
    documents = tables.documents(spark, folder)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.total).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document removal stats for passages of 50+ bytes seen in an earlier document."""
    return remove_repeated_passages(tables.documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring ASCII case."""
    groups_df = exact_duplicates(tables.documents(spark, folder))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("content_hash"))).drop(
        "content_hash"
    )


EXACT_DEDUP_SQL = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW same AS (PARTITION BY text)
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document by the standard source mix."""
    usage_df = standard_mix(tables.documents(spark, folder)).usage
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicates(tables.documents(spark, folder))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fixed and learned quality rule results, with its text statistics."""
    documents = tables.documents(spark, folder)
    model = learn_quality_rules(documents, tables.labels(spark, folder))
    results_df = apply_quality_rules(documents, model)
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results_df.select("doc_id", *metric_cols, "base_failed", "kept", "score")


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Pack sequences of up to 2,048 words into batches of up to 65,536, including padding."""
    return pack_batches(tables.documents(spark, folder))
