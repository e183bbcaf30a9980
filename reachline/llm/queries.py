"""Predefined queries that apply each corpus operator to the tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from reachline.llm.collocations import mine_collocations, get_top_collocations
from reachline.llm.decontamination import find_contamination
from reachline.llm.html_text import extract_main_text
from reachline.llm.language import fit_language_model, identify_languages
from reachline.llm.line_dedup import remove_duplicate_lines
from reachline.llm.merkle import build_manifest
from reachline.llm.near_dedup import cluster_near_duplicates
from reachline.llm.neighbours import find_nearest_neighbours
from reachline.llm.packing import tokenize_into_pieces, pack_pieces
from reachline.llm.page_archive import archive_pages, base32_sha1, read_archived_pages
from reachline.llm.simhash import find_simhash_components
from reachline.llm.toxicity import fit_toxicity_model, score_toxicity
from reachline.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    create_listed_rules,
    mine_block_rules,
)
from reachline.operators.joins import lookup_join
from reachline.scratch import new_scratch_path

SITE_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Rules are mined from ``labels``, joined on the document id at the end of the URL path. Toxic or low-quality
    documents are labelled as blocked. ``SITE_RULES`` take precedence over mined rules but are not used for mining.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id_expr = r"try_cast(regexp_extract(url, '^[^?#]*://[^?#]*/([0-9]+)(/|\\.html?)?([?#]|$)') AS bigint) AS doc_id"
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS blocked"
    )
    urls_df = pages_df.selectExpr("url", doc_id_expr).filter("doc_id IS NOT NULL")
    labelled_df = lookup_join(urls_df, labels_df.distinct(), on=["doc_id"], how="inner")
    return classify_urls(
        pages_df, create_listed_rules(spark, SITE_RULES), mine_block_rules(labelled_df)
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. About 20% are excluded from training and flagged as ``held_out``."""
    held_out_expr = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(
        documents_df,
        read_table(spark, data_dir, "labels").filter(f"NOT {held_out_expr}"),
    )
    return score_toxicity(documents_df, model).selectExpr(
        "doc_id",
        f"{held_out_expr} AS held_out",
        "score",
        "predicted",
        "n_windows",
        "n_toxic_windows",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 25% are excluded from training and flagged as ``held_out``."""
    held_out_expr = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
    documents_df = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents_df.filter(f"NOT {held_out_expr}"))
    return identify_languages(documents_df.select("doc_id", "text"), model).selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near duplicates of earlier lines removed."""
    return remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        f"{base32_sha1('payload')} AS payload_digest",
        "record_type",
        "refers_to",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        documents_df, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence id and offset."""
    pieces_df = tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces_df.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the cluster's representative with ``keep``."""
    clusters_df = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.selectExpr("doc_id", "class_id", "doc_id = class_id AS keep")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    components_df = find_simhash_components(read_table(spark, data_dir, "documents"))
    return components_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations that occur at least ten times."""
    return get_top_collocations(
        mine_collocations(read_table(spark, data_dir, "documents"))
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf and inclusion proof in the corpus Merkle tree."""
    return build_manifest(read_table(spark, data_dir, "documents"))
