"""Column names and constants shared across the library."""

MONTH = "month_start"
PRICE = "price"
PANEL = ("panel_id",)

# The twelve series in a panel: the price to forecast, followed by its candidate drivers.
SERIES = (
    "price",
    "gold",
    "dollar",
    "equity",
    "stock",
    "bond_yield",
    "manufacturing",
    "auto_sales",
    "ppi",
    "aluminum",
    "fx",
    "oil",
)
DRIVERS = SERIES[1:]

HORIZON = 3
TARGET_PRICE = "target_price_3m"
TARGET_RETURN = "target_return_3m"

# Computed values whose range is below this tolerance differ only by floating-point noise.
NOISE_TOLERANCE = 1e-9


def double_columns_ddl(columns) -> str:
    """Return a DDL fragment that declares each column as a double."""
    return ", ".join(f"{name} double" for name in columns)
