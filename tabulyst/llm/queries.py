"""Jobs that run each operator on a full stored table with production settings.

Every job takes a Spark session and a directory of Parquet tables. When an operator's output is
large, the job returns counts and checksums instead, which can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2

from tabulyst.llm.bpe import BytePairCodec
from tabulyst.llm.embedding_dedup import find_embedding_duplicates
from tabulyst.llm.html import fit_content_model, labelled_pages
from tabulyst.llm.line_dedup import drop_frequent_lines
from tabulyst.llm.near_dedup import find_near_duplicates
from tabulyst.llm.neighbor_search import VectorIndex
from tabulyst.llm.packing import split_into_pieces, pack_pieces
from tabulyst.llm.quality import fit_quality_model
from tabulyst.llm.secret_model import fit_randomness_model, generate_labelled_tokens
from tabulyst.llm.tokens import ID_TYPE, tokenize, vocabulary_path
from tabulyst.sources.tables import read_table
from tabulyst.support.parallel import ensure_min_partitions

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
NEIGHBORS = 5
QUERY_EVERY = 50

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

FREQUENT_LINE_REPORT_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of both outputs."""
    codec = BytePairCodec.from_rank_file(vocabulary_path(RANK_FILE, tokenizer_dir))
    encoded = _read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        (octet_length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def frequent_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in at least ten documents.

    Returns each document's line counts and a checksum of its remaining text.
    """
    cleaned = drop_frequent_lines(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth id, search all embeddings for the five nearest by cosine similarity."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return VectorIndex.build(embeddings).search(queries, NEIGHBORS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality ``score`` and class, with 20% ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    docs = _read_documents(spark, data_dir)
    score = fit_quality_model(docs, train_labels).score("text")
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def embedding_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster duplicate embeddings within each label at a cosine threshold of 0.98."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each piece."""
    return sequence_layout(_read_documents(spark, data_dir), tokenizer_dir)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack documents, replacing token ids with checksums to avoid shuffling them."""
    ids = tokenize("text", vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    pieces = split_into_pieces(docs, ids, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain ``text``, using a model fitted to the crawl."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    model = fit_content_model(labelled_pages(pages))
    texts = ensure_min_partitions(pages).select(
        "page_id", "url", model.main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


JOBS = (
    byte_pair_round_trip,
    embedding_duplicate_classes,
    embedding_neighbors,
    frequent_line_report,
    near_duplicate_classes,
    packed_documents,
    page_main_texts,
    quality_scores,
)
