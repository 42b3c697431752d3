"""Parse raw payloads: one row per fetch, with a body that may be truncated or an error page."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from courtline.days import ALL_DAYS, DayRange
from courtline.operators.ranking import latest_per_key
from courtline.runtime.reporting import report_counts
from courtline.runtime.scratch import materialize

FETCH_KEY = ("payload_id", "fetched_at")
FETCH_ORDER = ("fetched_at", "payload_id")

EMPTY = "empty"
MALFORMED = "malformed"
WRONG_SHAPE = "wrong_shape"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


@dataclass(frozen=True)
class JsonFeed:
    """A JSON feed and the declared schema of its content.

    ``field`` is the top-level field that holds the content, or ``None`` for the entire body.
    ``name`` is the value of the ``feed`` column in tables that hold several feeds.
    """

    table: str
    name: str | None
    field: str | None
    content_type: str

    def parse(self, payloads: DataFrame) -> DataFrame:
        """Parse this feed's fetches, adding either ``content`` or a failure ``reason`` to each.

        Bodies are parsed in the scan stage and never shuffled. Duplicate fetches are kept, as most
        callers go on to select only the latest per id.
        """
        if self.name:
            payloads = payloads.filter(col("feed") == self.name)
        body_type = self.content_type
        json_path = "$"
        content_col = "_parsed.body"
        if self.field:
            body_type = f"struct<{self.field}: {body_type}>"
            json_path = f"$.{self.field}"
            content_col = f"{content_col}.{self.field}"
        envelope_schema = f"body {body_type}, seal long, misfit string"
        envelope = from_json(
            _wrap_body_with_checksum(), envelope_schema, STRICT_JSON_OPTIONS
        )
        checksum = when(isnull("_parsed.misfit"), col("_parsed.seal"))
        parsed = evaluate_once(
            evaluate_once(payloads, _parsed=envelope), _whole=is_valid_json(checksum)
        )
        # A single type mismatch makes from_json discard the enclosing array. Such documents
        # are reparsed as a variant, which is slower but loses only the mismatched value.
        fallback = try_variant_get(try_parse_json("body"), json_path, self.content_type)
        content = coalesce(when(isnotnull("_parsed.misfit"), fallback), content_col)
        well_formed = col("_whole")
        return (
            parsed.withColumn("content", when(well_formed, content))
            .withColumn(
                "reason", when(isnull("content"), unreadable_reason(well_formed))
            )
            .drop("_whole", "_parsed")
        )


def unknown_feed_fetches(payloads: DataFrame, known_feeds: Sequence[str]) -> DataFrame:
    """Return fetches from unknown feeds, all marked unreadable with a ``reason``."""
    unknown_fetches = payloads.filter(~col("feed").isin(*known_feeds))
    return unknown_fetches.withColumn("reason", unreadable_reason(is_valid_json()))


def deduplicate_fetches(payloads: DataFrame) -> DataFrame:
    return payloads.dropDuplicates(list(FETCH_KEY))


def evaluate_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so predicate pushdown cannot re-evaluate them."""
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(struct_col)))


def _wrap_body_with_checksum() -> Column:
    checksum = xxhash64("body").cast("string")
    return concat(lit('{"body":'), "body", lit(',"seal":'), checksum, lit("}"))


def is_valid_json(*parsed_checksums: Column) -> Column:
    """Check whether ``body`` is exactly one valid JSON value.

    Spark ignores anything after the first value, so the body is wrapped in an envelope that ends
    with its checksum. A strict parser must reach that checksum, and the envelope must have exactly
    two keys. Pass ``parsed_checksums`` to reuse the result of an earlier strict parse.
    """
    checksum = coalesce(
        *parsed_checksums,
        from_json(_wrap_body_with_checksum(), "seal long", STRICT_JSON_OPTIONS)["seal"],
    )
    key_count = array_size(json_object_keys(_wrap_body_with_checksum()))
    return checksum.eqNullSafe(xxhash64("body")) & key_count.eqNullSafe(2)


def unreadable_reason(well_formed: Column) -> Column:
    """Classify a ``body`` that yielded no content as empty, malformed or a schema mismatch."""
    has_text = col("body").rlike(r"(?U)\S")
    return when(
        has_text, when(well_formed, WRONG_SHAPE).otherwise(MALFORMED)
    ).otherwise(EMPTY)


def filter_readable(fetches: DataFrame) -> DataFrame:
    return fetches.filter("reason IS NULL")


def unreadable(fetches: DataFrame) -> DataFrame:
    """Return the distinct fetches that failed to parse."""
    return fetches.filter("reason IS NOT NULL").drop("content").distinct()


def latest_readable_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest readable fetch for each ``payload_id``."""
    return latest_per_key(filter_readable(fetches), ["payload_id"], ["fetched_at"])


def materialize_fetches(
    fetches: DataFrame, label: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Materialize parsed fetches for reuse and log counts of unreadable ones within ``days``."""
    parsed = materialize(fetches.drop("body"))
    in_range = parsed.filter(days.covers("game_date"))
    report_counts(f"unreadable {label}", unreadable(in_range), "reason")
    return parsed
