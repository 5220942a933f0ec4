"""Read transactions from a normalised order warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, create_map, expr, lit, try_element_at

from tillwise.functions.money import finite_or_null
from tillwise.sources.inputs import table_path

# The warehouse has no payment method column, so order status is used as a proxy.
PAYMENT_BY_ORDER_STATUS = {"O": "credit_card", "F": "cash", "P": "debit_card"}


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one transaction per order line with a matching order, customer, nation, region and part.

    The customer and part tables grow over time, so there are no broadcast hints: Spark picks the
    join strategy from size statistics. The small tables are joined first and line items last.
    """

    def load_table(name: str) -> DataFrame:
        return spark.read.parquet(table_path(data_dir, name))

    nations_df = load_table("nation").join(
        load_table("region"), expr("n_regionkey = r_regionkey")
    )
    customers_df = load_table("customer").join(
        nations_df, expr("c_nationkey = n_nationkey")
    )
    orders_df = load_table("orders").join(customers_df, expr("o_custkey = c_custkey"))
    line_items_df = (
        load_table("lineitem")
        .join(load_table("part"), expr("l_partkey = p_partkey"))
        .join(orders_df, expr("l_orderkey = o_orderkey"))
    )
    quantity = finite_or_null("l_quantity").try_cast("int")
    transaction_id = concat_ws(
        "-", "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", quantity
    )
    payment_map = create_map(
        *[lit(x) for pair in PAYMENT_BY_ORDER_STATUS.items() for x in pair]
    )
    return line_items_df.select(
        transaction_id.alias("transaction_id"),
        col("c_name").alias("customer"),
        col("r_name").alias("region"),
        col("p_type").alias("category"),
        finite_or_null("l_extendedprice").alias("unit_price"),
        quantity.alias("quantity"),
        col("o_orderdate").cast("timestamp_ntz").alias("event_time"),
        try_element_at(payment_map, "o_orderstatus").alias("payment_method"),
    )
