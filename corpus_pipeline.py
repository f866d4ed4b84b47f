"""From raw documents to training batches, in five stages.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is checkpointed as Parquet under ``spark.checkpoint.dir`` before the next stage reads it. All
but the last preserve the input schema, including extra columns. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wattline.llm import tables
from wattline.llm.line_dedup import cleaned_documents, remove_boilerplate
from wattline.llm.mixing import mixed_documents, standard_mix
from wattline.llm.packing import pack_batches
from wattline.llm.quality_rules import apply_quality_rules, learn_quality_rules
from wattline.llm.simhash import near_duplicates, representative_documents
from wattline.session import build_session, new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are either all kept or all dropped.
    """
    model = learn_quality_rules(docs, tables.labels(spark, sf_dir))
    return apply_quality_rules(docs, model).filter("kept").select("document.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars`` for modified documents.

    Documents that lose all their words are dropped, except for one copy of each widely duplicated
    article. Documents without boilerplate pass through unchanged, even with null or empty text.
    Duplicate rows are preserved.
    """
    return cleaned_documents(remove_boilerplate(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group.

    Exact duplicate rows are also deduplicated, and all texts without words form a single group.
    """
    return representative_documents(
        docs, near_duplicates(docs, shingle_words=3, max_distance=2)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so that each source, including null, has its target share of words.

    Upsampled documents keep their id, and texts without words are dropped.
    """
    return mixed_documents(docs, standard_mix(docs))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words, including duplicate rows, into padded batches with one row per sequence."""
    return pack_batches(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training batches."""
    docs = tables.documents(spark, sf_dir)
    checkpoint_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the batches, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
