"""New facts are looked up in many tasks, however large one customer is."""

from ledgerline.plans import marts
from ledgerline.schema import STG_TRANSACTIONS_COLUMNS


def test_new_facts_are_dealt_before_lookups_multiply_them(spark):
    staged = spark.createDataFrame([], ", ".join(f"{c} string" for c in STG_TRANSACTIONS_COLUMNS))
    customers = spark.createDataFrame([], "customer_id long, current_flag boolean")
    merchants = spark.createDataFrame([], "merchant_id string")
    plan = marts.fct_new_rows(staged.select("transaction_id"), staged, customers, merchants)._jdf.queryExecution().analyzed().toString()
    lookups, dealt = plan.index("merchant_key"), plan.index("RepartitionByExpression")
    assert lookups < dealt < plan.rindex("LeftAnti")
