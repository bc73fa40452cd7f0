"""From raw documents to training tokens: filter, deduplicate, decontaminate, mask and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is a corpus dataset containing the labels and
benchmark tables. Stage output is materialized as Parquet and read back by the next stage, so losing
an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from pagemill import folders
from pagemill.llm import bpe, decontamination, jaccard, secret_scan, toxicity
from pagemill.llm.queries import (
    read_benchmark_items,
    read_corpus_table,
    train_toxicity_chain,
)
from pagemill.scratch import ScratchTable, clear_scratch
from pagemill.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is treated as empty; without labels, all rows are kept."""
    return toxicity.drop_toxic(docs, train_toxicity_chain(spark, sf_dir), ["toxic"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Rows with no words or no id are not clustered and are kept. Rows that share an id are deduplicated.
    """
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty text never matches."""
    return decontamination.drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the text and recompute n_chars. All rows are kept, and null text stays null."""
    return secret_scan.mask_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with token_ids, n_tokens and a round-trip flag. Null text yields no tokens."""
    encoded_df = bpe.with_tokens(docs, output="token_ids", offsets=False, decoded=True)
    tokens = col("token_ids")
    columns = {
        "token_ids": tokens["ids"],
        "n_tokens": size(tokens["ids"]).cast("long"),
        "round_trips": tokens["decoded"] == coalesce("text", lit("")),
    }
    return encoded_df.withColumns(columns).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, dropping each scratch table once the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.drop()
        docs = stage_table.rows
        previous_table = stage_table
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        folders.require_not_exists(spark, args.output)
        try:
            run(spark, args.dataset).write.parquet(args.output)
        finally:
            clear_scratch(spark)


if __name__ == "__main__":
    main()
