"""Queries that apply the operators to a corpus dataset, each a function of (spark, data_dir).

A corpus dataset is a directory with some of the Parquet tables in `CORPUS_TABLES`. Large outputs, such
as token ids, are reported as digests so that two runs can be compared row by row. Where a query can be
expressed in SQL, `sql/` holds the equivalent DuckDB statement, which the tests use as a reference.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    transform,
)

from pagemill.llm import (
    boilerplate,
    bpe,
    decontamination,
    jaccard,
    resharding,
    secret_scan,
    toxicity,
    url_filter,
)
from pagemill.scratch import scratch_folder
from pagemill.sources.tables import read_parquet, table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id long, quality int, toxic int",
    # Test items that must not be trained on.
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Site-level block and allow rules, which take precedence over pattern rules.
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), CORPUS_TABLES[name])


def read_equivalent_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.with_question_and_answer(
        read_corpus_table(spark, data_dir, "benchmark")
    )


def train_toxicity_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ClassifierChain:
    """Train a classifier chain on the labelled documents. `quality` is predicted first and feeds into `toxic`."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.train_chain(documents, labels, ["quality", "toxic"])


def resharded_documents(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Reshard the documents into shards of equal byte size, then read back each document's shard and slot."""
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("long") + 8
    source = resharding.ShardedTable.of_files(spark, table_path(data_dir, "documents"))
    resharded = resharding.reshard(
        source, scratch_folder(spark, "shards"), shards, size
    )
    return resharded.read().select(
        "doc_id",
        size.alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of known-pattern spans, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [*secret_scan.KNOWN_SECRET_PATTERNS, secret_scan.RANDOM_SECRET_KIND]
    *known_counts, random_count = (
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    )
    return secret_scan.with_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *known_counts,
        sha2(
            format_spans(filter_by_kind(*secret_scan.KNOWN_SECRET_PATTERNS)), 256
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        random_count,
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and match count, using three-word shingles and a Jaccard threshold of 0.9."""
    return jaccard.jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), words=3, threshold=0.9
    ).classes()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL filter verdict and the site rule or, failing that, the pattern that determined it."""
    site_rules = [("site", rule, verdict) for rule, verdict in SITE_RULES.items()]
    pattern_rules = [
        ("pattern", rule, "block") for rule in url_filter.UNWANTED_PATTERNS
    ]
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = url_filter.create_rules_df(spark, site_rules + pattern_rules)
    return url_filter.classify_urls(pages, rules).selectExpr(
        "page_id",
        "host",
        "path",
        "if(kind = 'site', rule, NULL) AS rule",
        "verdict",
        "if(kind = 'pattern', rule, NULL) AS pattern",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, which ones, and the extent of the overlap."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return decontamination.contamination_report(
        documents, read_benchmark_items(spark, data_dir)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and its last token's end offset."""
    return bpe.with_tokens(
        read_corpus_table(spark, data_dir, "documents"), decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(tokens.ids)) AS n_tokens",
        "sha2(array_join(cast(tokens.ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(tokens.ends, -1), 0)) AS covered_chars",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = boilerplate.extract_main_texts(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the probabilities predicted by the classifier chain."""
    scored = toxicity.with_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_chain(spark, data_dir),
    )
    is_toxic = f"toxicity.toxic >= {toxicity.DEFAULT_TOXICITY_THRESHOLD} AS toxic"
    return scored.selectExpr(
        "doc_id", is_toxic, "toxicity.toxic AS p_toxic", "toxicity.quality AS p_quality"
    )
