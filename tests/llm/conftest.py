import re

import pytest

from tests.plan_checks import recorded_plans, find_scaling_hazards

NATIVE_TESTS = ("test_pii", "test_licenses", "test_line_dedup", "test_components")


@pytest.fixture(autouse=True)
def only_scalable_plans(spark, request):
    """Fail on unscalable plans, allowing Arrow UDFs except in native operators, which must run entirely in the JVM."""
    with recorded_plans(spark) as plans:
        yield
    for plan in plans:
        assert set(find_scaling_hazards(plan)) <= {"ArrowEvalPython"}, plan
        if request.path.stem.startswith(NATIVE_TESTS):
            assert not re.search("Python|InArrow|InPandas", plan), plan
