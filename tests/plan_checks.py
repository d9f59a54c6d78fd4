"""Helpers for capturing Spark physical plans and detecting operators that do not scale."""

import re
from contextlib import contextmanager

_FORBIDDEN_OPERATORS_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython"
)
_GLOBAL_WINDOW_PATTERN = r"windowspecdefinition\((?:\w+#\w+ (?:ASC|DESC)|specified)"

# Unpartitioned windows are allowed over a top-k result, or a report with one row per holiday name, feature or feature pair.
_BOUNDED_REPORT_PATTERN = (
    r"TakeOrderedAndProject|keys=\[(?:holiday_name|feature|pair)#\d+\]"
)

# Literal inputs count as bounded, because Spark removes a top-k limit when it knows the input has fewer than k rows.
_UNBOUNDED_INPUT_PATTERN = r"FileScan|ExistingRDD|InMemoryTableScan|Range \("


@contextmanager
def recorded_plans(spark):
    """Yield a list that is populated on exit with the physical plan of every action run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    plans, baseline_id = [], get_last_execution_id()
    yield plans
    new_executions = [
        status_store.execution(previous_id + 1)
        for previous_id in range(baseline_id, get_last_execution_id())
    ]
    plans += [
        execution.get().physicalPlanDescription()
        for execution in new_executions
        if execution.isDefined()
    ]


def find_scaling_hazards(plan):
    is_unbounded = re.search(_UNBOUNDED_INPUT_PATTERN, plan) and not re.search(
        _BOUNDED_REPORT_PATTERN, plan
    )
    return re.findall(
        (
            f"{_FORBIDDEN_OPERATORS_PATTERN}|{_GLOBAL_WINDOW_PATTERN}"
            if is_unbounded
            else _FORBIDDEN_OPERATORS_PATTERN
        ),
        plan,
    )
