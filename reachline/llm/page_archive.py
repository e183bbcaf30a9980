"""Write and read web pages as WARC archives with payload deduplication."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reachline.functions.sql import exprs, literal
from reachline.llm.frames import store
from reachline.llm.warc_source import read_warc, register_warc
from reachline.operators.joins import lookup_join

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    r"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def base32_sha1(payload_expr: str) -> str:
    """Return SQL for the Base32 SHA-1 digest used by WARC. Every ten hex digits convert to eight Base32 digits."""
    chunk_expr = "lpad(conv(substr(hex, 10 * part + 1, 10), 16, 32), 8, '0')"
    chunk_array_expr = f"transform(array(sha1({payload_expr})), hex -> transform(sequence(0, 3), part -> {chunk_expr}))[0]"
    return f"translate(array_join({chunk_array_expr}, ''), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"


def archive_pages(
    pages_df: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Append one WARC record to ``archive_dir`` for each row of integer ``page_id``, ``url`` and ``html``.

    The payload is the untruncated HTML encoded as UTF-8. Null HTML produces an empty payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as a response
    record and the others as revisit records that reference it. Rows that tie for the smallest id or have a null id are
    also responses. Record ids are derived from the row, so duplicate rows share an id. The header for a null URL or id
    is omitted. Empty input produces an empty directory, and other columns are ignored.
    """
    register_warc(pages_df.sparkSession)
    payloads_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    # Deduplicate on SHA-256, since SHA-1 collisions can be crafted.
    payloads_df = payloads_df.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    row_hash_expr = "md5(to_json(struct(page_id, url, content)))"
    uuid_expr = f"regexp_replace({row_hash_expr}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
    payloads_df = payloads_df.selectExpr("*", f"{uuid_expr} AS record_id")

    eligible_df = payloads_df.filter(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    content_groups_df = eligible_df.groupBy("content").agg(
        *exprs("min(struct(page_id, record_id)) AS first", "count(*) AS n")
    )
    joined_df = lookup_join(
        payloads_df,
        store(content_groups_df.filter("n > 1").drop("n")),
        on=["content"],
        how="left",
    )
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df = joined_df.selectExpr(
        "*", "coalesce(first.page_id < page_id, false) AS is_revisit"
    ).selectExpr(
        "if(is_revisit, 'revisit', 'response') AS record_type",
        "record_id",
        f"{literal(warc_date)} AS date",
        "url AS target_uri",
        "page_id AS warc_page_id",
        f"'sha1:' || {base32_sha1('payload')} AS payload_digest",
        "if(is_revisit, first.record_id, NULL) AS refers_to",
        f"if(is_revisit, '{_REVISIT_PROFILE}', NULL) AS warc_profile",
        "'application/http; msgtype=response' AS content_type",
        f"'{_HTTP_HEADERS}' || length(payload) AS http_headers",
        "if(is_revisit, NULL, payload) AS payload",
    )
    records_df.write.format("warc").mode("append").save(archive_dir)


def read_archived_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's ``page_id``, ``url``, ``record_type``, full ``payload`` and ``refers_to`` page id.

    A revisit resolves to the payload of its response, or null if that response is not in ``archive_dir``. Revisits are
    found by reading only headers, and only the payloads they reference are copied.
    """
    header_schema = "warc_page_id bigint, target_uri string, record_type string, record_id string, refers_to string"
    revisits_df = store(
        read_warc(spark, archive_dir, "record_type = 'revisit'", header_schema)
    )
    responses_df = read_warc(
        spark,
        archive_dir,
        "record_type = 'response'",
        f"{header_schema}, payload binary",
    )
    common_cols = ("warc_page_id AS page_id", "target_uri AS url", "record_type")
    response_pages_df = responses_df.selectExpr(
        *common_cols, "payload", "bigint(NULL) AS refers_to"
    )
    if revisits_df.isEmpty():
        return response_pages_df

    referenced_df = responses_df.join(
        store(revisits_df.selectExpr("refers_to AS record_id").distinct()),
        "record_id",
        "semi",
    )
    originals_df = referenced_df.groupBy("record_id").agg(
        *exprs("min(struct(warc_page_id, payload)) AS original")
    )
    resolved_df = lookup_join(
        revisits_df,
        store(originals_df.toDF("refers_to", "original")),
        on=["refers_to"],
        how="left",
    )
    return response_pages_df.union(
        resolved_df.selectExpr(
            *common_cols, "original.payload", "original.warc_page_id"
        )
    )
