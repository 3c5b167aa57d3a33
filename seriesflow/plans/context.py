"""Shared helpers that read inputs and create stores for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.operators.indicators import indicator_view
from seriesflow.runtime import new_scratch_path
from seriesflow.sources.inputs import Inputs
from seriesflow.sources.store import Store


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``observations`` fact table from ``data_dir``."""
    return Inputs(spark, data_dir)["observations"]


def load_indicator_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator view from the fact table in ``data_dir``."""
    return indicator_view(read_facts(spark, data_dir))


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def create_store_from_facts(inputs: Inputs) -> Store:
    """Create a store seeded with the input facts. The first job to modify them writes a separate table."""
    store = create_empty_store(inputs.spark)
    store.facts.start_from(inputs["observations"])
    return store


def create_store_from_inputs(inputs: Inputs) -> Store:
    """Create a store seeded with the input facts and a copy of the series dimension."""
    store = create_store_from_facts(inputs)
    store.dimension.replace(inputs["dim_series"])
    return store
