"""Corpus preparation settings and the pipeline stages that apply them to a documents table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapcast.llm.mixing import Mixture, round_robin_weights
from lapcast.llm.packing import pack_pieces
from lapcast.llm.tokens import tokenize_into_pieces
from lapcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    compile_pattern_rules,
    compile_site_rules,
)
from lapcast.runtime import create_summary_table

MIN_DUPLICATE_BYTES = 400
MIN_PASSAGE_WORDS = 50
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIXTURE = Mixture(round_robin_weights([5, 2, 1]), scale=1.5, max_repeats=2)
NUM_SHARDS = 40

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048

# Each rule is (action, host, path prefix).
SITE_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
# URL patterns to block when no site rule matches.
BLOCKED_PATTERNS = {
    "gambling": (
        "^casino^",
        "^casinos^",
        "^bets^",
        "^betting^",
        "^jackpot^",
        "^online-poker^",
    ),
    "adult": ("^adult-*.*/", "^porn^", "^xxx^", "^escorts^"),
    "spam": (
        "^spam-*.*/",
        "^cheap^*^replica^",
        "^pills^",
        "^viagra^",
        "^payday-loans^",
    ),
    "advertising": (
        "^ads^",
        "^adserver^",
        "^popunder^",
        "/banner/*.gif^",
        "^affiliate_id=",
    ),
    "not content": (
        "/wp-admin/",
        "/wp-login.php^",
        "/cart/add^",
        "^sessionid=",
        "^replytocom=",
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table. Single-file tables are repartitioned, since the file may not be splittable."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return df.repartition(df.columns[0]) if len(df.inputFiles()) == 1 else df


def build_url_rules(spark: SparkSession) -> DataFrame:
    sites = create_summary_table(
        spark, SITE_RULES, StructType.fromDDL("action string, host string, path string")
    )
    block_rules = [
        (BLOCK, pattern)
        for patterns in BLOCKED_PATTERNS.values()
        for pattern in patterns
    ]
    patterns = create_summary_table(
        spark, block_rules, StructType.fromDDL("action string, pattern string")
    )
    return compile_site_rules(sites).unionByName(compile_pattern_rules(patterns))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's packed position and token id checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    checksummed = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksummed, SEQUENCE_TOKENS)
