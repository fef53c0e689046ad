"""Shop URL constants and parsing helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index

START = "./start"
SEARCH = "./find"
PRODUCT = "./ware"
BASKET = "./basket"
PAY = "./pay"

# All page types served by the shop.
SHOP_PAGES = (
    START,
    "./shelf",
    SEARCH,
    PRODUCT,
    "./saved",
    BASKET,
    PAY,
    "./account",
    "./guide",
)


def page(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def is_product(url: Column) -> Column:
    """Check whether the URL is a product page with a numeric ``id`` and nothing after it."""
    return url.rlike(rf"\A\Q{PRODUCT}?id=\E[0-9]+\z")
