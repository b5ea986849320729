"""Build training sequences from raw documents: filter, deduplicate, mask secrets and pack.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Every stage except the last preserves the columns of ``documents``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tabulyst import build_session
from tabulyst.llm.line_dedup import drop_frequent_lines
from tabulyst.llm.near_dedup import drop_near_duplicates
from tabulyst.llm.quality import fit_quality_model
from tabulyst.llm.queries import MIN_QUALITY, sequence_layout
from tabulyst.llm.secret_model import fit_randomness_model, generate_labelled_tokens
from tabulyst.llm.secret_scan import SecretScanner
from tabulyst.sources.tables import read_table
from tabulyst.support.storage import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``. Null text is scored as empty."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= MIN_QUALITY)


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more rows. Rows are kept even if no text remains."""
    other_columns = struct("*").dropFields("text").alias("rest")
    cleaned_df = drop_frequent_lines(docs.select("doc_id", "text", other_columns))
    columns = (
        name if name == "text" else col("rest")[name].alias(name)
        for name in docs.columns
    )
    return _update_char_count(cleaned_df.select(*columns))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per group. Null text is treated as empty."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with ``[SECRET]``. All rows are kept, and null text becomes empty."""
    scanner = SecretScanner(fit_randomness_model(generate_labelled_tokens(docs)))
    return _update_char_count(docs.withColumn("text", scanner.redact("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences. Null or empty text yields one end-token chunk."""
    return sequence_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage's output is written to a new subdirectory of ``output_dir`` (by default under the
    shared checkpoint directory) and read back. Texts are processed in full, extra columns of any
    name pass through to the last stage, and empty input produces empty output.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
