"""Helpers for capturing and inspecting the physical plans Spark executes, including writes."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython"
)
BODY_SHUFFLE_PATTERN = re.compile(r"\) Exchange\nInput .*\bbody#")


def capture_plans[T](
    spark: SparkSession, action: Callable[[], T]
) -> tuple[T, list[str]]:
    """Run ``action`` and return its result and physical plans.

    Streaming queries set their own job descriptions, so their plans are not captured.
    """
    label = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(label)
    try:
        result = action()
    finally:
        spark.sparkContext.setJobDescription(None)
    return result, get_recent_plans(spark, label)


def get_recent_plans(spark: SparkSession, label: str) -> list[str]:
    """Return the physical plans of the retained SQL executions whose description contains ``label``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    jvm_executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().toVector()
    )
    executions = (jvm_executions.apply(index) for index in range(jvm_executions.size()))
    return [
        execution.physicalPlanDescription()
        for execution in executions
        if label in execution.description()
    ]


def count_table_scans(table_name: str, plan: str) -> int:
    """Count the scans of an input table in the final executed plan."""
    scan_node_ids = re.findall(
        rf"^\((\d+)\) Scan parquet.*\n(?:.+\n)*?Location: .*/{table_name}\.parquet",
        plan,
        re.MULTILINE,
    )
    final_plan = plan.partition("== Initial Plan ==")[0]
    return sum(
        len(re.findall(rf"Scan parquet +\({node_id}\)", final_plan))
        for node_id in scan_node_ids
    )
