"""Formatting for the dashboard's tables."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, floor, lit, lpad, replace, rint

from courtline.functions import ColumnOrName, as_column

# Maps thumbnail URL size parameters to their player card equivalents.
CARD_IMAGE_SIZE = {"h=80": "h=254", "w=110": "w=350"}


def decimal_to_minutes(minutes: ColumnOrName) -> Column:
    """Format decimal minutes as ``M:SS``, e.g. 34.5 as ``34:30`` and 12.999 as ``13:00``."""
    total_seconds = rint(as_column(minutes) * 60).try_cast("long")
    seconds_part = lpad((total_seconds % 60).cast("string"), 2, "0")
    return concat(floor(total_seconds / 60).cast("string"), lit(":"), seconds_part)


def as_percent(rate: ColumnOrName) -> Column:
    return as_column(rate) * 100


def resize_image_url(url: ColumnOrName) -> Column:
    """Rewrite a thumbnail URL to the player card size; return an empty string if it is null."""
    for thumbnail_param, card_param in CARD_IMAGE_SIZE.items():
        url = replace(url, lit(thumbnail_param), lit(card_param))
    return coalesce(url, lit(""))
