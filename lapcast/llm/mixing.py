"""Mix sources to target weights using systematic sampling."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapcast.functions.numbers import null_to_zero
from lapcast.llm.frames import (
    join_source_rows,
    materialize,
    row_key,
    seeded_sort_keys,
    restore_passthrough_columns,
)
from lapcast.llm.text import word_count
from lapcast.operators.skew import Groups, Running, prepare_join_side, join_lookup
from lapcast.runtime import create_summary_table

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Fixed-point scale for expected copy counts, so that prefix sums are exact regardless of partitioning.
_REPEAT_SCALE = 2**24


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up each source by name. Unlisted sources get weight 0."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weights_df = create_summary_table(
            sources_df.sparkSession,
            weights.items(),
            StructType.fromDDL("source string, weight double"),
        )
        return join_lookup(sources_df, weights_df, ["source"]).fillna({"weight": 0.0})

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = (
            Groups.few(sources_df)
            .row_number("turn", [F.asc_nulls_last("source")])
            .rows()
        )
        weight = F.lit([float(weight) for weight in weights])[
            ((F.col("turn") - 1) % len(weights)).cast("int")
        ]
        return numbered_df.withColumn("weight", weight).drop("turn")

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """A data mixture of ``scale`` times the corpus word count, allocated across sources by weight.

    Each source is capped at ``max_repeats`` times its own word count; any shortfall is redistributed to the others.
    """

    weigh: WeightFunction
    scale: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        The columns are ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target``, ``copies`` and
        ``taken``.

        Within each source, documents occupy consecutive intervals whose lengths are their expected copy counts. The
        intervals are shifted by one seeded offset, and a document is sampled once for each integer in its interval.
        Documents are sorted by size with a seeded tiebreaker, so each source deviates from its target by less than
        its longest document.

        A null source is treated like any other. Null and empty texts have size 0, and a source with no words
        contributes nothing. Every row counts, including duplicates and rows with a null id. Other columns are
        ignored, and empty input produces empty output.
        """
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        sampled_df = self._draw(docs.select("doc_id", "text", "source"))
        return sampled_df.select(
            "key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            sampled_words,
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` with all columns, each repeated as many times as ``plan`` specifies.

        Rows with the same id, text and source are sampled individually, and each keeps its own other column values.
        """
        copies_df = self._draw(docs).select(
            "key", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
        return restore_passthrough_columns(
            join_source_rows(
                materialize(copies_df.select("key")), docs, row_key("text", "source")
            )
        )

    def _draw(self, docs: DataFrame) -> DataFrame:
        doc_sizes_df = materialize(
            docs.select(
                row_key("text", "source"), "source", word_count("text").alias("size")
            )
        )
        targets_df = self._targets(
            materialize(
                doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
        expected_copies = F.round(
            null_to_zero(F.try_divide("target", "source_size")) * _REPEAT_SCALE
        ).cast("bigint")
        joined_df = join_lookup(
            doc_sizes_df,
            prepare_join_side(targets_df.withColumn("expected", expected_copies)),
            ["source"],
        )

        source_groups = Groups.few(
            joined_df.withColumn("line", F.struct("source")), ["line"]
        )
        prefix_sums_df = source_groups.preceding(
            ["size", *seeded_sort_keys(self.seed)], before=Running.sum("expected")
        ).rows()
        offset = F.pmod(F.xxhash64(F.lit(self.seed), "source"), F.lit(_REPEAT_SCALE))
        num_copies = F.expr(
            f"(start + expected) DIV {_REPEAT_SCALE} - start DIV {_REPEAT_SCALE}"
        )
        return prefix_sums_df.withColumn(
            "start", null_to_zero("before") + offset
        ).withColumn("copies", num_copies)

    def _targets(self, sources_df: DataFrame) -> DataFrame:
        """Compute target word counts by water-filling: equal words per unit of weight, up to each source's cap.

        Sources saturate in order of cap per unit of weight. Assuming that all sources before a given one are
        saturated gives a lower bound on the rate. The bound is exact for the first unsaturated source, so the true
        rate is the maximum of these bounds.
        """
        word_cap = F.when(
            F.col("weight") > 0, F.col("source_size") * self.max_repeats
        ).otherwise(0)
        weighted_df = materialize(self.weigh(sources_df).withColumn("limit", word_cap))
        total_words, total_weight = weighted_df.agg(
            null_to_zero(F.sum("source_size")), null_to_zero(F.sum("weight"))
        ).first()

        running_aggs = {
            "given": Running.sum("limit"),
            "weight_spent": Running.sum("weight"),
        }
        prefix_sums = Groups.few(weighted_df.filter("weight > 0")).preceding(
            [F.expr("limit / weight"), "source"], **running_aggs
        )
        rate_bound = (self.scale * total_words - null_to_zero("given")) / F.greatest(
            total_weight - null_to_zero("weight_spent"), "weight"
        )
        words_per_weight = (
            prefix_sums.rows().agg(null_to_zero(F.max(rate_bound))).first()[0]
        )
        return weighted_df.select(
            "source",
            "source_size",
            F.least("limit", F.col("weight") * words_per_weight).alias("target"),
        )
