"""Parse team schedule pages. The HTML is not valid XML, so elements are extracted with regexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    when,
)

from courtline.functions import ColumnOrName
from courtline.functions.dates import parse_schedule_date
from courtline.sources.payloads import (
    deduplicate_fetches,
    evaluate_once,
    unreadable_reason,
)

SCHEDULE_TABLE_PATTERN = r'(?s)<tbody class="Table__TBODY">.*?</tbody>'
HEADING_ROWS = 2
VENUE_PREFIX_PATTERN = r"^(@|vs) "


def parse_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate fetches and extract the schedule table into ``content``.

    ``reason`` holds the failure reason for pages without a schedule table.
    """
    table_html = regexp_substr("body", lit(SCHEDULE_TABLE_PATTERN))
    return evaluate_once(deduplicate_fetches(pages), content=table_html).withColumn(
        "reason", when(isnull("content"), unreadable_reason(lit(True)))
    )


def schedule_rows(pages: DataFrame) -> DataFrame:
    """Parse each table row after the headers into ``game_date``, ``opponent`` and ``away``.

    ``problem`` explains why a row is not a valid game, e.g. for repeated headers and postponements.
    """
    passthrough_columns = [
        column
        for column in pages.columns
        if column not in ("body", "content", "reason")
    ]
    rows_df = (
        pages.select(
            *passthrough_columns,
            posexplode(_extract_elements("content", "tr")).alias("position", "row"),
        )
        .filter(col("position") >= HEADING_ROWS)
        .withColumn("cells", _extract_elements("row", "td"))
    )
    fields_df = evaluate_once(
        rows_df,
        date_text=_strip_html(get(_extract_elements(get("cells", 0), "span"), 0)),
        spans=_extract_elements(get("cells", 1), "span"),
    )
    opponent_text = _strip_html(get(_extract_elements(get("spans", 2), "a"), 0))
    games_df = evaluate_once(
        fields_df,
        game_date=parse_schedule_date("date_text", "season_start_year"),
        opponent=regexp_replace(opponent_text, VENUE_PREFIX_PATTERN, ""),
        away=_strip_html(get("spans", 0)).contains("@").cast("int"),
    )
    invalid_reason = when(isnull("game_date"), "no date").when(
        isnull("opponent"), "no opponent"
    )
    return games_df.select(
        *passthrough_columns,
        "game_date",
        "opponent",
        "away",
        invalid_reason.alias("problem"),
    )


def _extract_elements(html: ColumnOrName, tag: str) -> Column:
    return regexp_extract_all(html, lit(rf"(?s)<{tag}\b[^>]*>(.*?)</{tag}>"), 1)


def _strip_html(html: Column) -> Column:
    return regexp_replace(regexp_replace(html, r"<[^>]*>", ""), r"(?U)^\s+|\s+\z", "")
