"""Products that the same customers buy.

A customer's basket is the set of products they ever bought, so its size is
bounded by the number of products, not by the customer's lines.  Pairs are
made from baskets of small whole numbers and counted in the same task before
anything is shuffled.  The work in a basket grows with the square of its
size, so a large one is dealt out in blocks over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators.joins import fits_broadcast

# Products of a basket whose pairs one row of work makes.
BLOCK = 64


def numbered_products(bought: DataFrame) -> DataFrame:
    """``product_name, customers, item``: each product's customers, and a number that rises with its name.

    The numbers follow the order of a range sort, whose partitions are
    numbered one after the other; write the result before using it twice.
    """
    return (bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("product_name").withColumn("item", F.monotonically_increasing_id()))


def basket_pairs(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """``a, b, customers_both`` from distinct ``(Customer_ID, item)`` rows, ``a < b``."""
    baskets = items.groupBy("Customer_ID").agg(F.sort_array(F.collect_list("item")).alias("items"))
    size = F.size("items")
    small = baskets.where(size.between(2, block)).select("items", F.lit(1).alias("start"))
    blocks = F.explode(F.sequence(F.lit(1), size, F.lit(block)))
    # A fixed number of tasks: what these rows cost is their pairs, not their bytes.
    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = (baskets.where(size > block).select("Customer_ID", "items", blocks.alias("start"))
             .repartition(tasks, "Customer_ID", "start").drop("Customer_ID"))
    work = small.unionByName(large).select(
        "items", F.posexplode(F.slice("items", F.col("start"), F.lit(block))).alias("place", "a"), "start")
    after = F.slice("items", F.col("start") + F.col("place") + 1, F.size("items"))
    return (work.select("a", F.explode(after).alias("b")).groupBy("a", "b")
            .agg(F.count(F.lit(1)).alias("customers_both")))


def bought_together(bought: DataFrame, products: DataFrame, customers: int,
                    block: int = BLOCK) -> DataFrame:
    """Every pair of products with a common customer, and how much likelier than chance it is.

    ``bought`` holds distinct ``(Customer_ID, product_name)`` rows, ``products``
    is :func:`numbered_products` of it as written, and ``customers`` the number
    of customers in all.
    """
    side = F.broadcast(products) if fits_broadcast(products) else products
    pairs = basket_pairs(bought.join(side, "product_name").select("Customer_ID", "item"), block)
    for item, name in (("a", "product_a"), ("b", "product_b")):
        pairs = pairs.join(side.select(F.col("item").alias(item), F.col("product_name").alias(name),
                                       F.col("customers").alias(f"customers_{item}")), item)
    lift = F.col("customers_both") * F.lit(customers) / (
        F.col("customers_a").cast("double") * F.col("customers_b"))
    return pairs.select("product_a", "product_b", "customers_a", "customers_b", "customers_both",
                        lift.alias("lift"))
