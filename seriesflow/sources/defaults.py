"""Default catalog and quality rules for the four headline series, used when a deployment provides none."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.domain import POLICY_RATE, PRICE_INDEX, RECESSION_FLAG, UNEMPLOYMENT
from seriesflow.runtime import create_small_dataframe
from seriesflow.schemas import QUALITY_RULES

# ID, name, description and units of each headline series, in load order. All are monthly.
HEADLINE_SERIES = [
    [
        POLICY_RATE,
        "Policy rate",
        "Overnight rate that the central bank steers.",
        "Percent",
    ],
    [
        PRICE_INDEX,
        "Consumer price index",
        "Price level from which inflation is derived.",
        "Index",
    ],
    [
        UNEMPLOYMENT,
        "Unemployment rate",
        "Share of the labour force without work.",
        "Percent",
    ],
    [RECESSION_FLAG, "Recession flag", "1 during a recession, else 0.", "Binary (0/1)"],
]

# Series ID, minimum and maximum valid values, and the minimum row count expected for a full history.
HEADLINE_RULES = [
    (POLICY_RATE, 0.0, 25.0, 800),
    (PRICE_INDEX, 1.0, 500.0, 800),
    (UNEMPLOYMENT, 0.0, 100.0, 800),
    (RECESSION_FLAG, 0.0, 1.0, 800),
]


def build_default_catalog(entities_df: DataFrame) -> DataFrame:
    """Build a catalog listing the headline series for every ``entity_id``."""
    return (
        entities_df.select("entity_id")
        .distinct()
        .select(
            "entity_id", F.posexplode(F.lit(HEADLINE_SERIES)).alias("place", "series")
        )
        .selectExpr(
            f"entity_id * {len(HEADLINE_SERIES)} + place AS entry_id",
            "entity_id",
            "series[0] AS series_id",
            "series[1] AS series_name",
            "series[2] AS description",
            "series[3] AS units",
            "'Monthly' AS frequency",
        )
    )


def build_default_rules(spark: SparkSession) -> DataFrame:
    """Build the quality rules for the headline series: valid ranges and minimum row counts."""
    return create_small_dataframe(spark, HEADLINE_RULES, QUALITY_RULES)
