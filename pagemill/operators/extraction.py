"""Page extraction: transform HTTP records into keyed, decoded, single-line HTML.

Every step is a filter or a projection that preserves the other input columns. The plan has no shuffles
or Python UDFs, the steps work on both batch and streaming DataFrames, and Catalyst prunes the ones
whose columns a query doesn't use.
"""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from pagemill.functions import charsets, dates, keys, text, urls
from pagemill.operators.columns import with_pushdown_barrier, with_struct_fields
from pagemill.session import enable_lenient_decoding

HTML_TYPE = "text/html"

REJECT_REASONS = (
    "bad_record",
    "no_http",
    "not_html",
    "bad_uri",
    "bad_body",
    "bad_charset",
)


@cache
def _build_validation_rules(wanted_type: str = HTML_TYPE) -> dict[str, Column]:
    """Map each reject reason to the predicate a valid record must satisfy. Null counts as a failure."""
    return {
        "bad_record": isnull("read_error"),
        "no_http": col("has_http"),
        "not_html": col("content_type").contains(wanted_type),
        "bad_uri": urls.is_acceptable_uri("target_uri"),
        "bad_body": isnotnull("body"),
        "bad_charset": charsets.is_usable_charset("charset"),
    }


def filter_http(records: DataFrame) -> DataFrame:
    """Keep the records that contain an HTTP message."""
    return records.where(_build_validation_rules()["no_http"])


def filter_content_type(records: DataFrame, wanted_type: str = HTML_TYPE) -> DataFrame:
    """Keep the records whose content type contains `wanted_type` (case-sensitive substring match)."""
    return records.where(_build_validation_rules(wanted_type)["not_html"])


def filter_target_uri(records: DataFrame) -> DataFrame:
    """Keep the records whose target URI can be converted to a page key."""
    return records.where(_build_validation_rules()["bad_uri"])


def select_html(records: DataFrame, wanted_type: str = HTML_TYPE) -> DataFrame:
    """Apply the three filters that don't read the body. Status and record type are deliberately not checked."""
    return filter_target_uri(filter_content_type(filter_http(records), wanted_type))


def with_url_parts(records: DataFrame, column: str = "target_uri") -> DataFrame:
    """Add protocol, host, url_path and url_query."""
    parsed = records.withColumn("_url", urls.url_fields(column))
    return with_struct_fields(parsed, urls.url_parts("_url")).drop("_url")


def with_host_name(
    records: DataFrame, column: str = "target_uri", output_column: str = "host"
) -> DataFrame:
    """Add the lowercase host of a URI, or an empty string if it has none."""
    parsed = records.withColumn("_url", urls.url_fields(column))
    return parsed.withColumn(
        output_column, urls.host_name(urls.url_parts("_url")["host"])
    ).drop("_url")


def with_address(records: DataFrame, column: str = "target_uri") -> DataFrame:
    """Add the URL parts and address, which is the page key without its date stamp."""
    address = keys.address(column, "protocol", "host", "url_path", "url_query")
    return with_url_parts(records, column).withColumn("address", address)


def with_fetch_time(records: DataFrame, column: str = "http_date") -> DataFrame:
    """Add fetched_at from the server's Date header; null if the header is missing or can't be parsed."""
    parsed = records.withColumn("_date", dates.http_date_fields(column))
    return parsed.withColumn("fetched_at", dates.http_instant("_date")).drop("_date")


def with_date_stamp(records: DataFrame, legacy: bool = True) -> DataFrame:
    """Add the stamp column, derived from fetched_at."""
    return records.withColumn("stamp", dates.date_stamp("fetched_at", legacy=legacy))


def with_page_key(records: DataFrame, legacy: bool = True) -> DataFrame:
    """Add page_key and its components: URL parts, address, fetched_at and stamp."""
    stamped = with_date_stamp(with_fetch_time(with_address(records)), legacy)
    return stamped.withColumn("page_key", keys.page_key("address", "stamp"))


def with_charset(
    records: DataFrame, default: str = charsets.DEFAULT_CHARSET
) -> DataFrame:
    """Add charset and the declared flag, which is true if the content type specifies the charset."""
    return records.withColumns(
        {
            "charset": charsets.declared_charset("content_type", default=default),
            "declared": charsets.declares_charset("content_type"),
        }
    )


def with_body_text(records: DataFrame) -> DataFrame:
    """Add usable and body_text from charset and body. Malformed bytes become U+FFFD."""
    enable_lenient_decoding(records.sparkSession)
    return records.withColumns(
        {
            "usable": charsets.is_usable_charset("charset"),
            "body_text": charsets.decoded("body", "charset"),
        }
    )


def with_html(records: DataFrame, legacy: bool = True) -> DataFrame:
    """Add body_text and its single-line form, html."""
    return with_body_text(records).withColumn(
        "html", text.flattened("body_text", legacy=legacy)
    )


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add charset and reject_reason: the first validation rule a record fails, or null if it is valid."""
    rules = _build_validation_rules()
    passed = lit(True)
    failures = [
        when(~rules[reason].eqNullSafe(passed), reason) for reason in REJECT_REASONS
    ]
    return with_charset(records).withColumn("reject_reason", coalesce(*failures))


def validate_records(records: DataFrame, legacy: bool = True) -> DataFrame:
    """Return every record with either a reject_reason or the page columns that `extract_pages` adds."""
    extracted = with_html(
        with_page_key(
            with_pushdown_barrier(with_reject_reason(records), "reject_reason"), legacy
        ),
        legacy,
    )
    added_columns = [
        name
        for name in extracted.columns
        if name not in {*records.columns, "reject_reason"}
    ]
    return extracted.withColumns(
        {
            name: expr(f"if(reject_reason IS NULL, {name}, NULL)")
            for name in added_columns
        }
    )


def drop_rejects(records: DataFrame) -> DataFrame:
    """Keep the valid records and add their charset.

    The validation rules are applied as a plain conjunction so that they are pushed down into the scan.
    """
    return with_charset(records).where(reduce(and_, _build_validation_rules().values()))


def select_keyed_records(records: DataFrame, legacy: bool = True) -> DataFrame:
    """Return the valid records with their page keys, without decoding their bodies."""
    return with_page_key(drop_rejects(records), legacy)


def extract_pages(records: DataFrame, legacy: bool = True) -> DataFrame:
    """Extract one page per valid record, including duplicates and error pages.

    Reads read_error, has_http, content_type, target_uri, http_date and body. `legacy=False` produces
    stamps that sort chronologically and preserves word boundaries at line breaks, but its keys and
    text differ from those in existing output.
    """
    return with_html(select_keyed_records(records, legacy), legacy)
