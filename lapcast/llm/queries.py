"""Report queries that take ``(spark, folder)`` and run one operator over a full table with the recipe's settings.

Reports contain checksums instead of full texts, so that two runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapcast.llm import recipe
from lapcast.llm.language_id import identify_language, train_language_model
from lapcast.llm.near_dedup import find_near_duplicate_groups
from lapcast.llm.quality import evaluate_quality
from lapcast.llm.sharding import assign_shards
from lapcast.llm.substring_dedup import remove_repeated_passages
from lapcast.llm.suffix_dedup import remove_repeated_bytes
from lapcast.llm.text import to_hex64, to_utf8_bytes, split_words
from lapcast.llm.url_filter import filter_urls

# Storage overhead per record in bytes, excluding the text.
RECORD_OVERHEAD = 16


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return recipe.read_table(spark, folder, "documents").select(
        "doc_id", "text", *extra_columns
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long duplicate byte strings and report each document's removal counts and output checksum."""
    deduped = remove_repeated_bytes(
        _read_documents(spark, folder), recipe.MIN_DUPLICATE_BYTES
    )
    n_spans = F.size("removed_spans").cast("bigint").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts, distances from the corpus-derived language references, and filter result."""
    return evaluate_quality(
        _read_documents(spark, folder, "lang"), with_text=False
    ).drop("lang")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from model training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _read_documents(spark, folder, "lang").withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's size and target."""
    plan = recipe.MIXTURE.plan(_read_documents(spark, folder, "source"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each page is allowed or blocked, and the site rule or pattern that was applied."""
    verdicts = filter_urls(
        recipe.read_table(spark, folder, "pages").select("page_id", "url"),
        recipe.build_url_rules(spark),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each tokenized document piece in the packed training sequences."""
    return recipe.build_packing_manifest(_read_documents(spark, folder))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages found in earlier documents and report each document's word counts and output checksum."""
    deduped = remove_repeated_passages(
        _read_documents(spark, folder), recipe.MIN_PASSAGE_WORDS
    )
    kept_sha256 = F.sha2(F.array_join(split_words("kept_text"), " "), 256).alias(
        "kept_sha256"
    )
    return deduped.select("doc_id", "n_words", "n_removed", kept_sha256)


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shard and slot. Shards are balanced by row count, so adding one rebalances them all."""
    return assign_shards(
        _read_documents(spark, folder, "source"), recipe.NUM_SHARDS
    ).select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("bigint") + RECORD_OVERHEAD).alias(
            "size"
        ),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, folder),
        recipe.SHINGLE_WORDS,
        recipe.MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn("fingerprint", to_hex64("fingerprint"))
