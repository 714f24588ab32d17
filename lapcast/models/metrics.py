"""Evaluate and rank predictions. The aggregate expressions work in any ``groupBy``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.operators.skew import Groups
from lapcast.schemas import EVENT_KEY


def mean_absolute_error(actual: str = "target", predicted: str = "predicted") -> Column:
    return F.expr(f"avg(abs({predicted} - {actual}))")


def r_squared(actual: str = "target", predicted: str = "predicted") -> Column:
    """Return R-squared relative to the mean of the aggregated rows, or null if ``actual`` is constant."""
    r2_sql = f"1 - try_divide(avg(pow({predicted} - {actual}, 2)), var_pop({actual}))"
    return F.expr(f"IF(min({actual}) < max({actual}), {r2_sql}, NULL)")


def with_predicted_rank(
    predictions: DataFrame,
    partition_by: Sequence[str] = EVENT_KEY,
    ascending: bool = True,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Rank each race's drivers by ``predicted``, so the order is preserved when saved. Ties are broken by driver."""
    order_by = [
        F.asc_nulls_last("predicted") if ascending else F.desc_nulls_last("predicted"),
        "driver",
    ]
    ranked_df = (
        Groups.of(predictions, partition_by, sized_by)
        .row_number("predicted_rank", order_by)
        .rows()
    )
    return ranked_df.withColumn("predicted_rank", F.col("predicted_rank").cast("int"))


def accuracy_by_day(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics per ``eventdate``, and count the races whose fastest driver was predicted correctly."""
    scored_df = forecasts.dropna(subset=["actual", "predicted"])
    errors_df = scored_df.groupBy("eventdate").agg(
        F.count("*").alias("scored_rows"),
        mean_absolute_error("actual").alias("mae"),
        r_squared("actual").alias("r2"),
    )
    hits_df = (
        scored_df.groupBy("eventdate", *EVENT_KEY)
        .agg(
            F.expr(
                "min(struct(predicted, driver)).driver = min(struct(actual, driver)).driver AS hit"
            )
        )
        .groupBy("eventdate")
        .agg(F.count("*").alias("races"), F.count_if("hit").alias("fastest_hits"))
    )
    return errors_df.join(hits_df, "eventdate").select(
        "eventdate", "scored_rows", "races", "mae", "r2", "fastest_hits"
    )
