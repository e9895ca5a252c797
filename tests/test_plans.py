"""Physical-plan properties that matter at scale."""

from saleslake import queries as Q
from saleslake.layers import Layers
from saleslake.operators import kpis as K


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_query(spark, sf_small):
    fact = Layers(spark, sf_small).fact
    for stored in (fact, K.monthly_summary(fact)):
        assert "EvalPython" not in _plan(stored) and "PythonUDF" not in _plan(stored)
    for name in ("revenue_variance", "schema_drift", "reconcile_revenue",
                 "sku_velocity", "top_skus_revenue", "dq_duplicates"):
        plan = _plan(getattr(Q, name)(spark, sf_small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(Layers(spark, sf_small).quarantine("payments"))
    assert "PushedFilters: [Or(IsNull(order_id),LessThanOrEqual(payment_value,0.0))]" in plan
    plan = _plan(Layers(spark, sf_small).fact)
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_status:string," \
           "order_purchase_timestamp:timestamp>" in plan


def test_missing_keys_reads_ids_only(spark, sf_small):
    plan = _plan(Q.dq_missing_keys(spark, sf_small))
    assert "ReadSchema: struct<order_id:string,customer_id:string>" in plan and "hashpartitioning" not in plan


def test_fact_reduces_both_sides_before_the_join(spark, sf_small):
    plan = _plan(Layers(spark, sf_small).fact)
    # Partial aggregation of items and orders happens below the join.
    assert plan.count("partial_min") >= 2


def test_top_k_is_limited_per_partition(spark, sf_small):
    plan = _plan(Q.top_skus_revenue(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_fact_shuffles_each_side_once(spark, sf_small):
    assert _plan(Layers(spark, sf_small).fact).count("Exchange hashpartitioning") == 2


def test_period_comparisons_build_the_fact_once(spark, sf_small):
    for name in ("sales_growth_daily", "sales_growth_monthly", "revenue_variance", "active_retailers"):
        assert _plan(getattr(Q, name)(spark, sf_small)).count("FileScan parquet") == 2, name
