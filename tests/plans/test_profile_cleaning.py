from cutline.plans.data.profiles import clean_profiles
from cutline.sources.feeds import PROFILES
from cutline.sources.workspace import Workspace

MAX_COMPILED_METHOD_BYTES = 8000


def test_clean_profiles_codegen_stays_within_jit_method_size_limit(spark, invented):
    query_execution = clean_profiles(
        Workspace(spark, invented).feed(PROFILES)
    )._jdf.queryExecution()
    stages = query_execution.debug().codegenToSeq()
    method_sizes = [
        stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
    ]
    assert 0 < max(method_sizes) <= MAX_COMPILED_METHOD_BYTES


def test_clean_profiles_supports_column_pruning(spark, invented):
    query_execution = (
        clean_profiles(Workspace(spark, invented).feed(PROFILES))
        .select("ptje_nem")
        ._jdf.queryExecution()
    )
    assert list(
        query_execution.sparkPlan().collectLeaves().head().schema().fieldNames()
    ) == ["ptje_nem"]
