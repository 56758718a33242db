"""Fail any test that checkpoints or writes a DataFrame with an unscalable physical plan."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert [
        operator for operator in UNSCALABLE_OPERATORS if operator in plan
    ] == [], plan
    return df


def install_plan_guards(monkeypatch: pytest.MonkeyPatch) -> None:
    checkpoint = ClassicDataFrame.checkpoint
    write = ClassicDataFrame.write.fget
    monkeypatch.setattr(
        ClassicDataFrame, "checkpoint", lambda df: checkpoint(assert_scalable_plan(df))
    )
    monkeypatch.setattr(
        ClassicDataFrame, "write", property(lambda df: write(assert_scalable_plan(df)))
    )
    monkeypatch.delattr(ClassicDataFrame, "localCheckpoint")
