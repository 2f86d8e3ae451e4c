"""Schemas and sheet header mappings for the three retail source feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum

HeaderMap = Mapping[str, Mapping[str, str]]
"""Feed name -> sheet header -> staging column."""


class ColumnRole(Enum):
    """The semantic role of a column. The enum value is its Spark type in staging."""

    ID = "bigint"
    DATE = "timestamp_ntz"
    CODE = "string"
    MEASURE = "double"


@dataclass(frozen=True)
class Feed:
    """The schema and parsing settings of a source feed.

    Attributes:
        name: The feed's name, also used in table names.
        roles: Mapped column -> role, in staging order. The first column is the record id.
        headers: Sheet header -> mapped column.
        control_measure: The measure whose total is used to reconcile loads.
        decimal_mark: '.' or ',' if the source's decimal separator is known; inferred per value by default.
    """

    name: str
    roles: Mapping[str, ColumnRole]
    headers: Mapping[str, str]
    control_measure: str
    decimal_mark: str | None = None

    @classmethod
    def of(
        cls, name: str, columns: list[tuple[str, str, ColumnRole]], control_measure: str
    ) -> Feed:
        """Create a feed from (sheet header, column, role) tuples."""
        roles = {column: role for _, column, role in columns}
        return cls(
            name,
            roles,
            {header: column for header, column, _ in columns},
            control_measure,
        )

    @property
    def columns(self) -> list[str]:
        return list(self.roles)

    @property
    def record_id(self) -> str:
        return self.columns[0]

    @property
    def date_column(self) -> str:
        return self.columns_of(ColumnRole.DATE)[0]

    @property
    def measures(self) -> list[str]:
        return self.columns_of(ColumnRole.MEASURE)

    def columns_of(self, role: ColumnRole) -> list[str]:
        return [column for column in self.roles if self.roles[column] is role]

    def spellings(self, column: str) -> list[str]:
        """Return the accepted headers for ``column``, including its own name unless that maps to another column."""
        aliases = [
            header for header, target in self.headers.items() if target == column
        ]
        return aliases if column in self.headers else [*aliases, column]

    def with_headers(self, headers: Mapping[str, str]) -> Feed:
        """Return a copy of this feed with a different header mapping."""
        unknown_columns = sorted(set(headers.values()) - set(self.roles))
        if unknown_columns:
            raise ValueError(
                f"The header map of feed '{self.name}' names unknown columns: {', '.join(unknown_columns)}"
            )
        return replace(self, headers=dict(headers))


# Default sheet headers for each feed, with their staging columns and roles.
SALES = Feed.of(
    "sales",
    [
        ("Sale_ID", "sale_id", ColumnRole.ID),
        ("Sale_Date", "sale_date", ColumnRole.DATE),
        ("Product_ID", "product_id", ColumnRole.ID),
        ("Customer_ID", "customer_id", ColumnRole.ID),
        ("Store_ID", "store_id", ColumnRole.ID),
        ("Quantity", "quantity", ColumnRole.MEASURE),
        ("Unit_Price", "unit_price", ColumnRole.MEASURE),
        ("Discount_Percent", "discount_percent", ColumnRole.MEASURE),
        ("Sales_Amount", "sales_amount", ColumnRole.MEASURE),
        ("Profit_Margin", "profit_margin", ColumnRole.MEASURE),
    ],
    control_measure="sales_amount",
)
INVENTORY = Feed.of(
    "inventory",
    [
        ("Inventory_ID", "inventory_id", ColumnRole.ID),
        ("Date", "snapshot_date", ColumnRole.DATE),
        ("Warehouse_ID", "warehouse_id", ColumnRole.ID),
        ("Category_ID", "category_id", ColumnRole.ID),
        ("Product_Code", "product_code", ColumnRole.CODE),
        ("Stock_Quantity", "stock_qty", ColumnRole.MEASURE),
        ("Reorder_Level", "reorder_level", ColumnRole.MEASURE),
        ("Unit_Cost", "unit_cost", ColumnRole.MEASURE),
        ("Total_Value", "total_value", ColumnRole.MEASURE),
    ],
    control_measure="total_value",
)
HR = Feed.of(
    "hr",
    [
        ("Record_ID", "record_id", ColumnRole.ID),
        ("Employee_ID", "employee_id", ColumnRole.ID),
        ("Review_Date", "review_date", ColumnRole.DATE),
        ("Department_ID", "department_id", ColumnRole.ID),
        ("Performance_Score", "performance_score", ColumnRole.MEASURE),
        ("Hours_Worked", "hours_worked", ColumnRole.MEASURE),
        ("Overtime_Hours", "overtime_hours", ColumnRole.MEASURE),
        ("Salary", "salary", ColumnRole.MEASURE),
        ("Bonus", "bonus", ColumnRole.MEASURE),
    ],
    control_measure="salary",
)
FEEDS = (SALES, INVENTORY, HR)


def resolve_feeds(header_map: HeaderMap | None = None) -> list[Feed]:
    """Return the three feeds with ``header_map`` applied. Omitted feeds keep their default headers."""
    header_map = header_map or {}
    unknown_feeds = sorted(set(header_map) - {feed.name for feed in FEEDS})
    if unknown_feeds:
        raise ValueError(
            f"The header map names unknown feeds: {', '.join(unknown_feeds)}"
        )
    return [
        feed.with_headers(header_map.get(feed.name, feed.headers)) for feed in FEEDS
    ]
