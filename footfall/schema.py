"""Columns, keys and schemas of the behaviour log in each layer. Schemas are always explicit, never inferred."""

from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

# The four event types in funnel order: page view, add to cart, favourite, purchase.
BEHAVIORS = ("pv", "cart", "fav", "buy")

# Deduplication key: rows that match on these columns are the same event, even if their categories differ.
EVENT_KEY = ("user_id", "item_id", "ts", "behavior")


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable columns appended."""
    return StructType(
        [
            *schema.fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


EVENT_SCHEMA = extend_schema(
    StructType(),
    user_id=LongType(),
    item_id=LongType(),
    category_id=LongType(),
    behavior=StringType(),
    ts=LongType(),
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# The cleaned layer. ``dt`` stays a string, although Spark's partition type inference would read it as a date.
DETAIL_SCHEMA = extend_schema(EVENT_SCHEMA, dt=StringType())

# Events as received by the collector, with their arrival time and nightly load date.
FEED_SCHEMA = extend_schema(EVENT_SCHEMA, arrival_ts=LongType(), load_dt=StringType())

# Raw text files, archived with one row per line.
LINE_SCHEMA = extend_schema(
    StructType(), line_id=LongType(), file_name=StringType(), line=StringType()
)
