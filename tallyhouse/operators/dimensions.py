"""The five dimensions of the star schema. Keys are the natural ids, with 0 for the unknown member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import HR, INVENTORY
from tallyhouse.functions.dates import calendar_attributes, date_to_key, day_floor
from tallyhouse.functions.keys import (
    UNKNOWN_KEY,
    UNKNOWN_LABEL,
    fill_product_code,
    product_number,
    store_label,
)
from tallyhouse.operators.cleanse import distinct_keys, file_order
from tallyhouse.operators.quantiles import aggregate_with_medians
from tallyhouse.operators.rfm import METRICS, SCORES, Segmentation

STORE_TYPE = "retail"


def with_unknown_member(
    dimension: DataFrame,
    key: str,
    unknown_key: int = UNKNOWN_KEY,
    keys: DataFrame | None = None,
    **values,
) -> DataFrame:
    """Add a row for ``unknown_key`` unless the key already exists. Other columns are null unless set in ``values``.

    Args:
        keys: A DataFrame of just the dimension's key column, if that is cheaper to compute than the dimension.
    """
    values = {**values, key: unknown_key}
    member_cols = [
        F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in dimension.schema
    ]
    existing_count = (
        (dimension if keys is None else keys)
        .filter(F.col(key) == unknown_key)
        .agg(F.count("*").alias("rows"))
    )
    return existing_count.filter("rows = 0").select(*member_cols).unionByName(dimension)


def sales_members(sales: DataFrame) -> DataFrame:
    """Reduce sales to two rows per product and two per store, preserving all products, stores and the date range."""
    grouped = sales.groupingSets(
        [["product_id"], ["store_id"]], "product_id", "store_id"
    )
    bounds = grouped.agg(
        F.array(F.min("sale_date"), F.max("sale_date")).alias("bounds")
    )
    return bounds.select(
        "product_id", "store_id", F.explode("bounds").alias("sale_date")
    )


def date_bounds(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with the ``first_day`` and ``last_day`` of a timestamp column, or nulls if it has no values."""
    return rows.agg(
        day_floor(F.min(column)).alias("first_day"),
        day_floor(F.max(column)).alias("last_day"),
    )


def date_spine(rows: DataFrame, column: str) -> DataFrame:
    """Generate every ``date`` from the first to the last day of a timestamp column, including days without data."""
    offsets = F.explode(
        F.sequence(F.lit(0), F.datediff("last_day", "first_day"))
    ).alias("offset")
    days = date_bounds(rows, column).select("first_day", offsets)
    return days.select(F.date_add("first_day", "offset").alias("date"))


def dim_date(sales: DataFrame) -> DataFrame:
    """Build the date dimension over the range of sale dates. It has no unknown member."""
    days = date_spine(sales, "sale_date")
    return days.select(
        date_to_key("date").alias("date_id"), "date", *calendar_attributes("date")
    )


def _with_parsed_product_id(codes: DataFrame) -> DataFrame:
    """Prepend the ``product_id`` parsed from each product code, dropping codes that cannot be parsed.

    Uses explode because a filter would be pushed below the upstream deduplication and parse every inventory row.
    """
    return codes.select(
        F.explode(F.array_compact(F.array(product_number("product_code")))).alias(
            "product_id"
        ),
        "*",
    )


def product_catalogue(inventory: DataFrame) -> DataFrame:
    """Return the distinct (``product_id``, ``product_code``, ``category_id``) triples in inventory that have no nulls."""
    return _with_parsed_product_id(
        distinct_keys(inventory, "product_code", "category_id")
    )


def build_product_dimension(
    product_ids: DataFrame, catalogue: DataFrame, **unknown_values
) -> DataFrame:
    """Left-join distinct product ids to the catalogue, generate missing codes and add the unknown member."""
    products = product_ids.join(catalogue, "product_id", "left")
    products = products.withColumn(
        "product_code", fill_product_code("product_code", "product_id")
    )
    return with_unknown_member(
        products.select(F.col("product_id").alias("product_key"), "*"),
        "product_key",
        keys=product_ids.toDF("product_key"),
        product_id=UNKNOWN_KEY,
        product_code=UNKNOWN_LABEL,
        **unknown_values,
    )


def dim_product(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Build the dimension of sold products, with every code and category recorded for them in inventory.

    A product with several codes or categories has several rows, so a join on ``product_key`` can
    fan out fact rows. Use :func:`dim_product_current` for such joins.
    """
    return build_product_dimension(
        distinct_keys(sales, "product_id"), product_catalogue(inventory)
    )


def sold_products(products: DataFrame) -> DataFrame:
    """Return the sold ``product_id`` values from a :func:`dim_product` result, possibly with duplicates.

    Product 0 may be real, so the unknown member is identified by its code: every other code ends in a digit.
    """
    return products.filter(F.col("product_code") != UNKNOWN_LABEL).select("product_id")


def current_catalogue(inventory: DataFrame) -> DataFrame:
    """Return the code and category from each ``product_id``'s latest snapshot, and its number of ``variants``."""
    snapshot_order = F.struct("snapshot_date", file_order(inventory, INVENTORY))
    by_variant = inventory.dropna(subset=["product_code", "category_id"]).groupBy(
        "product_code", "category_id"
    )
    return (
        _with_parsed_product_id(by_variant.agg(F.max(snapshot_order).alias("seen")))
        .groupBy("product_id")
        .agg(
            F.max(F.struct("seen", "product_code", "category_id")).alias("latest"),
            F.count("*").alias("variants"),
        )
        .select("product_id", "latest.product_code", "latest.category_id", "variants")
    )


def dim_product_current(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Build the dimension of sold products with exactly one row per key, using the latest code and category."""
    return build_product_dimension(
        distinct_keys(sales, "product_id"), current_catalogue(inventory)
    ).fillna({"variants": 0})


def customer_dimension(segmentation: Segmentation) -> DataFrame:
    """Build the customer dimension from a segmentation, adding an unknown member with null attributes."""
    customers = segmentation.segments().select(
        F.col("customer_id").alias("customer_key"), *METRICS, *SCORES
    )
    return with_unknown_member(customers, "customer_key")


def dim_customer(sales: DataFrame) -> DataFrame:
    """Build the customer dimension with recency, frequency and monetary (RFM) metrics, scores and segment."""
    return customer_dimension(Segmentation.of_sales(sales))


def dim_store(sales: DataFrame) -> DataFrame:
    """Build the store dimension from the stores that appear in sales."""
    stores = distinct_keys(sales, "store_id").select(
        F.col("store_id").alias("store_key"),
        "store_id",
        store_label("store_id").alias("store_name"),
        F.lit(STORE_TYPE).alias("store_type"),
    )
    return with_unknown_member(
        stores,
        "store_key",
        store_id=UNKNOWN_KEY,
        store_name=UNKNOWN_LABEL,
        store_type=UNKNOWN_LABEL,
    )


def employee_profile(hr: DataFrame) -> DataFrame:
    """Return each employee's first non-null department in file order, and median salary and bonus over all reviews."""
    first_department = F.min_by(
        "department_id", F.when(F.isnotnull("department_id"), file_order(hr, HR))
    )
    return aggregate_with_medians(
        hr.filter("employee_id IS NOT NULL"),
        ["employee_id"],
        {"salary": "salary", "bonus": "bonus"},
        first_department.alias("department_id"),
    )


def dim_employee(hr: DataFrame) -> DataFrame:
    """Build the employee dimension from employee profiles, adding the unknown member."""
    employees = employee_profile(hr).select(
        F.col("employee_id").alias("employee_key"), "*"
    )
    return with_unknown_member(employees, "employee_key", employee_id=UNKNOWN_KEY)
