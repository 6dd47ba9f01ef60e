"""Collect shuffle metrics from executed query plans."""

from __future__ import annotations

import pytest

from wedgework.plans import scratch


def measure_shuffles(query, metric: str = "shuffleRecordsWritten") -> tuple:
    """Return the result of ``query()`` and the sum of ``metric`` over all its shuffles.

    The sum includes the shuffles needed to build intermediate scratch tables.
    """
    metric_values, original_write = [], scratch._write

    def measure_and_write(df, metrics):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        stack = [execution.executedPlan()]
        while stack:
            node = stack.pop()
            if (name := node.nodeName()) == "AdaptiveSparkPlan":
                stack.append(node.executedPlan())
            elif name.endswith("QueryStage"):
                stack.append(node.plan())
            else:
                if name == "Exchange":
                    metric_values.append(node.metrics().apply(metric).value())
                children = node.children()
                stack += [children.apply(i) for i in range(children.size())]
        return original_write(df, metrics)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "_write", measure_and_write)
        return scratch.store(query()).df, sum(metric_values)
