"""Physical plan text of a DataFrame, for plan-shape tests."""


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
