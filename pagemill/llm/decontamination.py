"""Detect training documents that contain benchmark items.

Items are indexed with BM25 weights, and every passage of every document is run as a query against that
index. Each candidate is verified by the fraction of the item's question and answer that appears
verbatim in the document. The index is broadcast, so the corpus is never shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    expr,
    inline_outer,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sort_array,
    substr,
    when,
    xxhash64,
)

from pagemill.llm.batches import (
    RaggedArray,
    make_chunked_udf,
    concat_ranges,
    sanitize_text,
)
from pagemill.llm.wand import BlockMaxIndex
from pagemill.llm.words import hash_ngrams, tokenize_alphanumeric
from pagemill.scratch import ScratchTable, materialize, materialize_with_cleanup

# Maximum words per index entry. Passages are twice as long and overlap by half, so a copied entry
# is always fully contained in one passage.
ENTRY_WORDS = 64

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for flagging a document as containing a benchmark item.

    A passage's BM25 score for an entry, normalized by the entry's score against itself, must reach
    `min_score`. Matching n-grams of `ngram` words must then cover `min_overlap` of the question, the
    answer or both combined, and at least `min_words` words unless they cover the whole item.
    """

    min_score: float = 0.4
    ngram: int = 5
    min_overlap: float = 0.5
    min_words: int = 10


def with_question_and_answer(items_df: DataFrame, text: str = "text") -> DataFrame:
    """Split the `text` column into an answer (the last sentence) and a question (everything before it)."""
    question = regexp_extract(text, r"(?sU)\A(.*[.?!:])\s++(?=\w)", 1)
    answer = substr(text, length(question) + 1)
    return items_df.withColumns(
        {
            "question": when(question == "", col(text)).otherwise(question),
            "answer": when(question != "", answer),
        }
    )


def _word_hashes(text: str) -> Column:
    return make_chunked_udf(
        lambda: lambda texts: tokenize_alphanumeric(texts).hashes().to_arrow(),
        "array<long>",
    )(sanitize_text(text))


def _entries(items_df: DataFrame, min_words: int) -> DataFrame:
    """Split items into index entries, returning columns item, entry and words.

    The question and answer are indexed separately if each has at least `min_words` words.
    """
    split_condition = f"least(size(question), size(answer)) >= {min_words}"
    parts_expr = f"explode(if({split_condition}, array(question, answer), array(question || answer))) AS part"
    step = expr(f"int(ceil(size(part) / ceil(size(part) / {ENTRY_WORDS})))")
    parts_df = items_df.selectExpr("item", parts_expr).withColumn("step", step)
    offsets_df = parts_df.withColumn(
        "start", expr("explode(sequence(0, size(part) - 1, step))")
    )
    words = expr("slice(part, least(start, size(part) - step) + 1, step) AS words")
    return offsets_df.select(
        "item", monotonically_increasing_id().alias("entry"), words
    )


def bm25_postings(entries_df: DataFrame) -> DataFrame:
    """Build BM25 postings with columns item, entry, length, term and impact.

    The impact is the term's BM25 weight divided by the entry's total weight.
    """
    entries_table = ScratchTable(entries_df, mean_length=avg(F.size("words")))
    terms_df = entries_table.rows.selectExpr(
        "item", "entry", "size(words) AS length", "explode(words) AS term"
    )
    term_freq_df = terms_df.groupBy("item", "entry", "length", "term").count()
    doc_freq_df = term_freq_df.groupBy("term").agg(F.count("*").alias("entries"))
    idf = log1p((entries_table.count - col("entries") + 0.5) / (col("entries") + 0.5))
    length_norm = _K1 * (
        1 - _B + _B * col("length") / (entries_table.totals["mean_length"] or 1)
    )
    weighted_df = term_freq_df.join(doc_freq_df, "term").withColumn(
        "weight", idf * col("count") / (col("count") + length_norm)
    )
    impact = col("weight") / F.sum("weight").over(Window.partitionBy("entry"))
    return weighted_df.select("item", "entry", "length", "term", impact.alias("impact"))


class _ContaminationMatcher:
    """Retrieves and verifies candidate matches for one shard of the benchmark items."""

    def __init__(
        self, items: pa.Table, postings: pd.DataFrame, criteria: ContaminationCriteria
    ):
        self._criteria = criteria
        self._item_ids = items["item_id"].combine_chunks()
        self._parts = [
            RaggedArray.of_lists(items[name].combine_chunks())
            for name in ("question", "answer")
        ]
        # Entries of similar length have similar impacts, so sorting by length keeps the block-max bounds tight.
        entries = postings.drop_duplicates("entry").sort_values(["length", "entry"])
        self._entry_items = pd.Index(items["item"].to_numpy()).get_indexer(
            entries["item"]
        )
        entry_indices = pd.Index(entries["entry"]).get_indexer(postings["entry"])
        self._index = BlockMaxIndex(
            postings["term"].to_numpy(), entry_indices, postings["impact"].to_numpy()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts).hashes()

        # A document may contain an entire benchmark, so sort its n-grams once and reuse them for all candidates.
        @cache
        def get_sorted_ngrams(row: int, ngram_size: int) -> np.ndarray:
            return np.sort(_hash_word_ngrams(words[row], ngram_size))

        verified = []
        for (row, item), score in sorted(self._retrieve(words).items()):
            if overlaps := self._verify(partial(get_sorted_ngrams, row), item):
                verified.append((row, item, score, *overlaps))
        rows, items, *metrics = zip(*verified) if verified else [()] * 5
        fields = [
            self._item_ids.take(pa.array(items, pa.int64())),
            *(pa.array(values, pa.float64()) for values in metrics),
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["item_id", "score", "question_overlap", "answer_overlap"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), matches
        )

    def _retrieve(self, words: RaggedArray) -> dict[tuple[int, int], float]:
        """Return the highest passage score for each (row, item) pair that reaches `min_score`."""
        passage_counts = np.maximum((words.lengths - 1) // ENTRY_WORDS, 1)
        rows = np.repeat(np.arange(len(words)), passage_counts)
        starts = words.offsets[rows] + ENTRY_WORDS * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        terms = words.holding(self._index.term_numbers(words.values))
        passages = terms.cut(
            starts, np.minimum(words.offsets[rows + 1] - starts, 2 * ENTRY_WORDS)
        )
        hits = self._index.search(passages, self._criteria.min_score)
        score_order = np.argsort(hits.scores)
        pairs = zip(
            rows[hits.queries[score_order]].tolist(),
            self._entry_items[hits.entries[score_order]].tolist(),
        )
        return dict(zip(pairs, hits.scores[score_order].round(6).tolist()))

    def _verify(
        self, get_doc_ngrams: Callable[[int], np.ndarray], item: int
    ) -> list[float | None]:
        """Return the question and answer overlap ratios, or an empty list if the criteria are not met."""
        sizes = [len(part[item]) for part in self._parts]
        overlap_counts = [
            _count_overlapping_words(part[item], get_doc_ngrams, self._criteria.ngram)
            for part in self._parts
        ]
        min_words = min(self._criteria.min_words, sum(sizes))
        counts_and_sizes = zip(
            [*overlap_counts, sum(overlap_counts)], [*sizes, sum(sizes)]
        )
        if not any(
            count >= max(min_words, self._criteria.min_overlap * size)
            for count, size in counts_and_sizes
        ):
            return []
        return [
            count / size if size else None for count, size in zip(overlap_counts, sizes)
        ]


def _hash_word_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    return hash_ngrams(RaggedArray(words, np.array([0, len(words)])), ngram_size).values


def _count_overlapping_words(
    part: np.ndarray, get_doc_ngrams: Callable[[int], np.ndarray], ngram_size: int
) -> int:
    """Count the words of `part` covered by n-grams that also occur in the document.

    A part shorter than `ngram_size` must match in full.
    """
    window_size = min(ngram_size, len(part))
    if not window_size:
        return 0
    part_ngrams = _hash_word_ngrams(part, window_size)
    doc_ngrams = get_doc_ngrams(window_size)
    is_match = np.searchsorted(doc_ngrams, part_ngrams, "right") > np.searchsorted(
        doc_ngrams, part_ngrams
    )
    return np.count_nonzero(np.convolve(is_match, np.ones(window_size)))


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    index_words: int = 1_000_000,
) -> DataFrame:
    """Return doc_id, item_id, score, question_overlap and answer_overlap for each item found in a document.

    `items_df` must have columns item_id, question and answer. Matching ignores case and punctuation.
    A null text, question or answer is treated as empty, and an empty part has a null overlap. Items
    shorter than `criteria.ngram` words never match, since they could occur by chance. Items are
    deduplicated, but duplicate documents each produce their own rows. Long documents are searched in
    full. If either input is empty, the result is empty.

    Each index covers about `index_words` words of items, which bounds the data collected and broadcast.
    Larger benchmarks are sharded into multiple indexes that use global BM25 weights, and the documents
    are scanned once per shard.
    """
    distinct_df = items_df.select("item_id", "question", "answer").distinct()
    hashed_df = distinct_df.withColumns(
        {part: _word_hashes(part) for part in ("question", "answer")}
    )
    word_count = F.size("question") + F.size("answer")
    items_table = ScratchTable(
        hashed_df.withColumn("item", monotonically_increasing_id()),
        words=F.sum(word_count),
    )
    eligible_df = items_table.rows.where(word_count >= criteria.ngram)
    postings_df = materialize(bm25_postings(_entries(eligible_df, criteria.min_words)))

    num_shards = math.ceil((items_table.totals["words"] or 1) / index_words)
    metric_fields = "score: double, question_overlap: double, answer_overlap: double"
    result_type = f"array<struct<item_id: {items_df.schema['item_id'].dataType.simpleString()}, {metric_fields}>>"

    def search_shard(shard: int) -> DataFrame:
        in_shard = pmod(xxhash64("item"), lit(num_shards)) == shard
        make_matcher = partial(
            _ContaminationMatcher,
            eligible_df.where(in_shard).toArrow(),
            postings_df.where(in_shard).toArrow().to_pandas(),
            criteria,
        )
        return docs_df.select(
            col(doc_id).alias("doc_id"),
            make_chunked_udf(make_matcher, result_type)(sanitize_text(text)).alias(
                "found"
            ),
        )

    matches_df = reduce(DataFrame.union, map(search_shard, range(num_shards)))
    return matches_df.select("doc_id", inline_outer("found")).where("score IS NOT NULL")


def contamination_report(
    docs_df: DataFrame,
    items_df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Summarize the `find_contamination` results for every row of `docs_df`.

    Returns doc_id, a contaminated flag, the matched item_ids, and the maximum score and overlaps.
    """
    matches_df = materialize_with_cleanup(
        lambda: find_contamination(docs_df, items_df, doc_id, text, **options)
    )
    max_metrics = [
        F.max(name).alias(name)
        for name in ("score", "question_overlap", "answer_overlap")
    ]
    summary_df = matches_df.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"), *max_metrics
    )
    report_df = docs_df.select(col(doc_id).alias("doc_id")).join(
        summary_df, "doc_id", "left"
    )
    return report_df.selectExpr(
        "doc_id", "score IS NOT NULL AS contaminated", "* EXCEPT (doc_id)"
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop rows whose ID is flagged by `find_contamination`. Rows with a null ID are kept."""
    contaminated_df = materialize_with_cleanup(
        lambda: find_contamination(docs_df, items_df, doc_id, text, **options).select(
            "doc_id"
        )
    )
    return docs_df.join(
        contaminated_df, docs_df[doc_id] == contaminated_df["doc_id"], "left_anti"
    )
