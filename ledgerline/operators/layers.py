"""Layer transformations: raw → bronze → silver → gold, as pure DataFrame functions.

Writing and reading the layers is left to :mod:`ledgerline.plans.layers`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, functions as F

from ledgerline.functions.dates import parse_sale_date, shift_to_year
from ledgerline.functions.draws import int_draw, uniform_draw
from ledgerline.functions.fulfilment import fulfilment_dates
from ledgerline.operators.ordinal import resample
from ledgerline.operators.tables import (cast_columns, dedupe_by_key, distinct_rows,
                                         drop_incomplete_rows, is_missing, rename_columns)
from ledgerline.schemas import (CUSTOMER_SPLIT, GOLD_CUSTOMER_COLUMNS, GOLD_ORDER_COLUMNS,
                                GOLD_PRODUCT_COLUMNS, GOLD_WIDE_RENAMES, INT_COLUMNS,
                                LONG_COLUMNS, ORDER_SPLIT, PRODUCT_SPLIT, RAW_COLUMNS,
                                SOURCE_COLUMNS, WIDE_COLUMNS)

ROW_KEY = "_row_key"

# The ids of a sale line, which the wide table and each of its splits hold.
LINE_IDS = ["Transaction_ID", "Customer_ID", "Product_ID"]


def with_row_key(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """A 64-bit content hash per row, the key the deterministic draws use."""
    cols = cols or df.columns
    return df.withColumn(ROW_KEY, F.xxhash64(*[F.col(c) for c in cols]))


def with_stored_row_key(df: DataFrame) -> DataFrame:
    """A 64-bit key per row of a Parquet scan, from its file and its place in the file.

    Copies of a line get keys of their own, so they draw independently and
    spread over tasks.  A table copied to another folder keeps its keys.
    """
    return df.select(*df.columns, F.xxhash64("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
                     .alias(ROW_KEY))


def parse_raw_dates(raw: DataFrame) -> DataFrame:
    """The source columns with ``Date`` parsed strictly to a date."""
    return raw.select(*[parse_sale_date("Date").alias("Date") if c == "Date" else F.col(c)
                        for c in SOURCE_COLUMNS + [ROW_KEY] if c in raw.columns])


def synthesize_year(df: DataFrame, source_year: int = 2024, target_year: int = 2025,
                    factor: float = 1.4, uplift: tuple[float, float] = (1.15, 1.25),
                    seed: int = 1, fresh_ids: bool = False) -> DataFrame:
    """Rows of a synthetic year drawn from ``source_year`` rows, to append to ``df``.

    Exactly ``floor(m * factor)`` of the ``m`` source rows are drawn with
    replacement and copied whole, with ``Year`` set to the target, the date
    moved into it (29 February to the 28th) and ``Total_Amount`` multiplied
    by a per-draw factor in ``[low, high)``.  The copies keep their source's
    ``Transaction_ID`` unless ``fresh_ids``, which numbers them upward from
    the largest id present.
    """
    source = df.where(F.col("Year") == F.lit(source_year))
    drawn = resample(source, factor, seed, order_cols=[ROW_KEY, "Transaction_ID"])
    low, high = uplift
    scale = F.lit(low) + F.lit(high - low) * uniform_draw("uplift", ["draw_id"], seed)
    changes = {
        "Year": F.lit(target_year).cast("int"),
        "Date": shift_to_year("Date", target_year),
        "Total_Amount": F.col("Total_Amount") * scale,
        ROW_KEY: F.xxhash64(F.lit("synthetic"), F.lit(seed), F.col("draw_id")),
    }
    if fresh_ids:
        top = df.agg(F.max("Transaction_ID")).first()[0] or 0
        changes["Transaction_ID"] = F.lit(top + 1) + F.col("draw_id")
    return drawn.withColumns(changes).select(*df.columns)


def product_ids_by_name(df: DataFrame, name_col: str = "products") -> DataFrame:
    """``_name, Product_ID``: one id in 10000–99999 per distinct name (null is a name too).

    Names are numbered densely in the order of their hash.  There are 90,000
    such ids; more names than that fail the job.
    """
    from ledgerline.operators.ordinal import with_ordinal
    names = (df.select(F.col(name_col).alias("_name")).distinct()
             .withColumn("_h", F.xxhash64(F.col("_name"))))
    numbered = with_ordinal(names, ["_h", "_name"], "_n")
    taken = F.when(F.col("_n") < 90000, F.col("_n") + 10000).otherwise(
        F.raise_error(F.lit("more than 90,000 product names for five-digit product ids")))
    return numbered.select("_name", taken.cast("bigint").alias("Product_ID"))


def enrich(df: DataFrame, seed: int = 1, date_col: str = "Date", per: str = "row") -> DataFrame:
    """Add ``Ship_Date``, ``Delivery_Date`` and ``Product_ID`` from the row key's draws.

    ``per="row"`` draws a product id for every line, unrelated to the
    product name; ``per="name"`` gives every product name one id.
    """
    from ledgerline.operators.joins import fits_broadcast
    pick = int_draw("delivery", [ROW_KEY], 2, seed)
    ship, delivery = fulfilment_dates(date_col, "Customer_Segment", pick)
    out = df.withColumns({"Ship_Date": ship, "Delivery_Date": delivery})
    if per == "name":
        ids = product_ids_by_name(out)
        side = F.broadcast(ids) if fits_broadcast(ids) else ids
        return out.join(side, out["products"].eqNullSafe(side["_name"]), "inner").drop("_name")
    product = F.lit(10000) + int_draw("product", [ROW_KEY], 90000, seed)
    return out.withColumn("Product_ID", product.cast("bigint"))


def bronze_wide(raw: DataFrame, seed: int = 1, factor: float = 1.4, source_year: int = 2024,
                target_year: int = 2025, fresh_ids: bool = False,
                per: str = "row") -> DataFrame:
    """Raw landing lines → the 33-column bronze wide table, synthetic year included.

    Lines keyed by :func:`with_stored_row_key` draw one by one; without a key,
    copies of a line share their draws.
    """
    keyed = raw if ROW_KEY in raw.columns else with_row_key(raw.select(*RAW_COLUMNS))
    parsed = parse_raw_dates(keyed)
    synthetic = synthesize_year(parsed, source_year, target_year, factor, seed=seed,
                                fresh_ids=fresh_ids)
    return enrich(parsed.unionByName(synthetic), seed, per=per).select(*WIDE_COLUMNS)


def shared_lines(wide: DataFrame) -> DataFrame:
    """``line``: a hash of the ids of every wide row whose ids another row carries too."""
    return (wide.groupBy(F.xxhash64(*LINE_IDS).alias("line")).agg(F.count(F.lit(1)).alias("rows"))
            .where("rows > 1").select("line"))


def distinct_lines(wide: DataFrame, cols: list[str], shared: DataFrame | None = None) -> DataFrame:
    """Distinct rows over ``cols``, the ids of a line among them.

    Given the :func:`shared_lines` of ``wide``, few enough to broadcast, only
    the rows they name are compared; all others are distinct by their ids and
    need no shuffle.
    """
    if shared is None:
        return distinct_rows(wide, cols)
    rows = wide.select(*cols, F.xxhash64(*LINE_IDS).alias("line"))
    alone = rows.join(F.broadcast(shared), "line", "left_anti")
    compared = rows.join(F.broadcast(shared), "line", "left_semi")
    return alone.select(*cols).unionByName(distinct_rows(compared, cols))


def entity_splits(wide: DataFrame, shared: DataFrame | None = None) -> dict[str, DataFrame]:
    """Distinct customer (17), order (15) and product (7) rows of the wide table.

    ``shared`` is as for :func:`distinct_lines`.
    """
    return {"customer": distinct_lines(wide, CUSTOMER_SPLIT, shared),
            "order": distinct_lines(wide, ORDER_SPLIT, shared),
            "product": distinct_lines(wide, PRODUCT_SPLIT, shared)}


def clean(df: DataFrame) -> DataFrame:
    """Drop rows with any null (or NaN), then cast ids to bigint and counts to int."""
    return cast_columns(drop_incomplete_rows(df), LONG_COLUMNS, INT_COLUMNS)


def birth_year(df: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Add ``Birth_Year`` = as-of year − ``Age`` (the current year by default)."""
    year: Column = F.lit(as_of_year) if as_of_year is not None else F.year(F.current_date())
    return df.withColumn("Birth_Year", (year - F.col("Age")).cast("int"))


def silver_tables(bronze: DataFrame, as_of_year: int | None = None,
                  splits: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Clean the wide table and each split on its own columns; customers gain ``Birth_Year``.

    ``splits`` are the distinct splits of ``bronze`` when already computed.
    """
    wide = bronze.select(*WIDE_COLUMNS)
    splits = splits or entity_splits(wide)
    return {"wide": clean(wide),
            "customer": birth_year(clean(splits["customer"]), as_of_year),
            "order": clean(splits["order"]),
            "product": clean(splits["product"])}


def null_audit(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``table, stage, column_name, null_count`` of every column before and after cleaning."""
    parts = []
    for stage, frames in (("before", before), ("after", after)):
        for name, df in frames.items():
            counts = df.agg(*(F.count_if(is_missing(df, c)).alias(f"nulls{i}") for i, c in enumerate(df.columns)))
            columns = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"nulls{i}").alias("null_count"))
                                for i, c in enumerate(df.columns)))
            parts.append(counts.select(F.lit(name).alias("table"), F.lit(stage).alias("stage"),
                                       F.inline(columns)))
    return reduce(DataFrame.unionByName, parts)


def duplicate_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``table, total_rows, distinct_rows, duplicate_rows`` of each table; repeats are combined before the shuffle."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*(F.col(f"`{c}`") for c in df.columns)).agg(F.count(F.lit(1)).alias("_copies"))
        total = F.coalesce(F.sum("_copies"), F.lit(0))
        parts.append(groups.agg(total.alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                                (total - F.count(F.lit(1))).alias("duplicate_rows"))
                     .select(F.lit(name).alias("table"), "*"))
    return reduce(DataFrame.unionByName, parts)


def counting_nulls(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` and an observation of its rows (``rows``) and of the nulls in each column, by position.

    The counts are taken by whatever job writes the rows, so they cost no pass of their own.
    """
    seen = Observation()
    nulls = [F.count_if(is_missing(df, c)).alias(f"nulls{i}") for i, c in enumerate(df.columns)]
    return df.observe(seen, F.count(F.lit(1)).alias("rows"), *nulls), seen


def still_distinct(before: DataFrame, after: DataFrame) -> bool:
    """Whether cleaning distinct rows left them distinct: no column was dropped or cast."""
    types = {f.name: f.dataType for f in after.schema}
    return all(types.get(f.name) == f.dataType for f in before.schema)


def gold_transactions(silver: DataFrame) -> DataFrame:
    """One row per non-null ``Transaction_ID`` (the first by file position), gold names.

    Silver's leading index column ``_c0`` orders the survivor and is not carried.
    """
    order = [F.col("_c0")] if "_c0" in silver.columns else [F.col(c) for c in WIDE_COLUMNS]
    survivors = dedupe_by_key(silver.where(F.col("Transaction_ID").isNotNull()),
                              ["Transaction_ID"], order)
    return rename_columns(survivors.select(*WIDE_COLUMNS), GOLD_WIDE_RENAMES)


def gold_customers(wide: DataFrame) -> DataFrame:
    """One row per customer, all values from that customer's smallest ``order_id``."""
    one = dedupe_by_key(wide, ["Customer_ID"], [F.col("order_id")])
    return rename_columns(one, {"Email": "customer_email", "Phone": "customer_phone"}).select(
        *GOLD_CUSTOMER_COLUMNS)


def gold_orders(wide: DataFrame) -> DataFrame:
    """One row per transaction with the order columns under gold names."""
    return rename_columns(wide, {"order_amount": "price", "Shipping_Method": "shipping_method",
                                 "Payment_Method": "payment_method",
                                 "Order_Status": "order_status"}).select(*GOLD_ORDER_COLUMNS)


def gold_products(wide: DataFrame) -> DataFrame:
    """One row per product id, holding the order and customer of its smallest ``order_id``."""
    one = dedupe_by_key(wide, ["product_id"], [F.col("order_id")])
    return one.select(*GOLD_PRODUCT_COLUMNS)
