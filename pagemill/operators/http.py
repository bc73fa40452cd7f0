"""Parse the HTTP messages in record blocks into status, headers and body."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from pagemill.functions import http
from pagemill.operators.columns import with_pushdown_barrier


def with_http(records: DataFrame) -> DataFrame:
    """Add has_http, http_status, http_head, content_type, http_date and body.

    Reads `block` and `record_content_type`. If a record has no parseable HTTP head, has_http is false
    and the other columns are null. The body is kept as stored, even if chunked or compressed. Use
    `with_http_headers` to extract additional headers from http_head.
    """
    heads = (
        records.withColumn("_text_size", http.head_text_size("block"))
        .withColumn("_size", http.head_size("block", "_text_size"))
        .withColumn("_head", http.raw_head("block", "_size"))
        .withColumn("_kind", http.message_kind("record_content_type", "_head"))
        .withColumn("http_head", when(isnotnull("_kind"), http.unfolded("_head")))
    )
    parsed = with_http_headers(heads, content_type="Content-Type", http_date="Date")
    return with_pushdown_barrier(
        parsed, "_size", "_kind", "http_head", "content_type", "http_date"
    ).selectExpr(
        "* EXCEPT (_text_size, _size, _head, _kind)",
        "_kind IS NOT NULL AS has_http",
        "if(_kind = 'response', int(substring(http_head, 10, 3)), NULL) AS http_status",
        "if(_kind IS NULL, NULL, substring(block, _size + 1)) AS body",
    )


def with_http_headers(messages: DataFrame, **headers: str) -> DataFrame:
    """Add a column for each header, as in `with_http_headers(messages, server="Server")`."""
    return messages.withColumns(
        {
            column: http.http_header("http_head", name=header)
            for column, header in headers.items()
        }
    )
