"""Definitions of the shop's five source tables: keys, schemas, sync cursors and accepted values."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Accepted status and payment method codes, in standardised form.
ORDER_STATUSES = ("COMPLETED", "PENDING", "CANCELLED", "RETURNED")
PAYMENT_METHODS = ("CARD", "PAYPAL", "BANK_TRANSFER", "CASH")
PAYMENT_STATUSES = ("PAID", "PENDING", "REFUNDED")


@dataclass(frozen=True, eq=False)
class Entity:
    """A table in the shop's database. The silver layer restores exactly this schema.

    optional: the columns that are nullable in the source.
    parents: maps each foreign key to the referenced table, whose primary key has the same name.
    codes: maps each categorical column to its accepted values.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    codes: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key, which is the first column."""
        return next(iter(self.columns))

    @property
    def change_time(self) -> str | None:
        """The update timestamp column used to order row versions, if the table has one."""
        return "updated_at" if "updated_at" in self.columns else None

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


CUSTOMERS = Entity(
    "customers",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "country": "string",
        "signup_date": "date",
        "updated_at": "timestamp",
    },
    optional=("phone", "city", "country"),
)

PRODUCTS = Entity(
    "products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "brand": "string",
        "price": "decimal(10,2)",
        "in_stock": "boolean",
        "updated_at": "timestamp",
    },
    optional=("category", "brand"),
)

ORDERS = Entity(
    "orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "status": "string",
        "total_amount": "decimal(12,2)",
        "updated_at": "timestamp",
    },
    parents={"customer_id": "customers"},
    codes={"status": ORDER_STATUSES},
)

ORDER_ITEMS = Entity(
    "order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
    },
    parents={"order_id": "orders", "product_id": "products"},
)

PAYMENTS = Entity(
    "payments",
    {
        "payment_id": "bigint",
        "order_id": "bigint",
        "payment_method": "string",
        "amount": "decimal(12,2)",
        "payment_status": "string",
        "payment_date": "date",
        "updated_at": "timestamp",
    },
    optional=("payment_date",),
    parents={"order_id": "orders"},
    codes={"payment_method": PAYMENT_METHODS, "payment_status": PAYMENT_STATUSES},
)

# In dependency order: parent tables come before their children.
ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)


def get_child_entities(parent: Entity) -> list[Entity]:
    """Return the entities that have a foreign key to `parent`."""
    return [entity for entity in ENTITIES if parent.name in entity.parents.values()]
