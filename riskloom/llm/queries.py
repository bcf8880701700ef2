"""Queries that run the operators on a directory of tables with production settings and return auditable reports.

The directory contains ``documents`` (doc_id, text, lang), ``embeddings`` (vec_id, embedding, label), ``pages``
(page_id, url, html) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    crc32,
    greatest,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
)
from pyspark.sql.functions import col

from riskloom.llm import (
    bpe,
    chunking,
    hyperplanes,
    language,
    minhash,
    packing,
    search,
    sharding,
    urls,
    warc,
)
from riskloom.llm.batches import flatten_lists
from riskloom.llm.vocabulary import Vocabulary, get_tokenizer_path
from riskloom.operators.skew import adaptive_skew_join
from riskloom.sources.scratch import create_scratch_dir

SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT = 0
URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    return minhash.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), minhash.MinHash(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen passages removed, along with the removed byte ranges."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = chunking.remove_repeated_passages(documents, spans_column="removed_spans")
    removed_bytes = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return cleaned.select(
        "doc_id",
        (removed_bytes > 0).alias("has_repeats"),
        removed_bytes.alias("removed_bytes"),
        "removed_spans",
        "text",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to same-label vectors with cosine similarity >= 0.93, and its resulting cluster."""
    return hyperplanes.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), label_column="label"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and of the decoded text."""
    vocabulary = Vocabulary(get_tokenizer_path(tokenizer_dir))
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        arrow_udf(_hash_token_ids, "string")("ids").alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(documents.filter(~is_held_out))
    predictions = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.predict("text").alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "language", "lang_pred"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece within the 2,048-token training sequences."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences, keeping only a checksum per piece to avoid shuffling the token ids."""
    vocabulary = Vocabulary(get_tokenizer_path(tokenizer_dir))
    pieces = packing.tokenize_and_split(
        documents, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT, keep_ids=False
    )
    return packing.pack(pieces, SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the crawl rules, falling back to host reputation.

    A numeric last path segment is taken as the page's document id. The page counts as bad if that document is
    labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(urls.url_path("url"), r"/(\d+)(\.\w+|/)?$", 1).try_cast(
        "bigint"
    )
    is_bad = greatest(col("toxic") == 1, col("quality") == 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("is_bad"))
    )
    labelled_urls = adaptive_skew_join(
        pages.select("url", doc_id.alias("doc_id")), labels, ["doc_id"]
    )
    classified = urls.classify_urls(
        pages, urls.compute_host_reputation(pages, labelled_urls), URL_RULES
    )
    return classified.drop("url")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth vector by inner product, after quantizing to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize(col("embedding"), 256).alias("embedding")
    )
    return search.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each record's metadata."""
    path = f"{output_dir or create_scratch_dir(spark, 'pages')}/archive"
    warc.write_archive(
        warc.build_page_records(
            read_table(spark, data_dir, "pages"), datetime.now(UTC)
        ),
        path,
    )
    records = warc.read_archive(spark, path).withColumn(
        "header", warc.extract_warc_header(col("record"))
    )
    return records.select(
        warc.field(col("header"), "Page-ID").cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        warc.field(col("header"), "WARC-Type").alias("record_type"),
        warc.field(col("header"), "Refers-To-Page-ID")
        .cast("bigint")
        .alias("refers_to"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle all documents into eight shards balanced by row count, read them back, and return per-row metadata."""
    path = f"{output_dir or create_scratch_dir(spark, 'documents')}/shards"
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharding.write_shards(
        read_table(spark, data_dir, "documents"), path, shards=8
    ).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _hash_token_ids(ids: pa.Array) -> pa.Array:
    """Return the SHA-256 of each list of token ids, encoded as little-endian unsigned 32-bit integers."""
    values, offsets = flatten_lists(ids)
    return pa.array(
        [
            hashlib.sha256(values[start:stop].astype("<u4")).hexdigest()
            for start, stop in pairwise(offsets)
        ]
    )
