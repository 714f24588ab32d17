"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last returns the same columns as ``docs``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapcast.llm import recipe
from lapcast.llm.frames import (
    with_passthrough_columns,
    get_passthrough_column,
    restore_passthrough_columns,
)
from lapcast.llm.near_dedup import drop_near_duplicates
from lapcast.llm.quality import evaluate_quality
from lapcast.llm.substring_dedup import remove_repeated_passages
from lapcast.runtime import build_session, scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows are treated alike."""
    evaluated_df = evaluate_quality(with_passthrough_columns(docs, "text", "lang"))
    return restore_passthrough_columns(evaluated_df.filter("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and duplicate rows, keeping each group's smallest id (nulls last).

    Null and empty texts form one group.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop documents that lose all their words.

    ``n_chars``, if present, is recomputed for modified texts. All other rows are unchanged, including null and empty
    texts, rows with a null id, and rows that only share passages with rows of the same id.
    """
    deduped_df = remove_repeated_passages(
        with_passthrough_columns(docs, "doc_id", "text"), recipe.MIN_PASSAGE_WORDS
    )
    updates = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(
            get_passthrough_column(deduped_df, "n_chars")
        )
    return restore_passthrough_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words").withColumns(updates),
        *updates,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words. Copies keep their id."""
    return recipe.MIXTURE.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences, duplicates included. Null or empty text is one end-of-document token."""
    return recipe.build_packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to the shared scratch folder."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
