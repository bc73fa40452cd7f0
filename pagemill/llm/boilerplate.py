"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

The words of a host's pages are concatenated and sorted into a suffix array, where a passage repeated
across pages forms a run of adjacent suffixes. Text covered by such passages is boilerplate, and the
remaining unique runs locate a page's main content. Markup determines how to treat boilerplate that
does not repeat, such as comments, rotating ads and the menus of a single-page host.

A large host is split into partitions, each with its own suffix array. A passage on some fraction of the
host's pages reaches that fraction in at least one partition, so each partition generates candidate
passages and then all partitions count them. Counts are therefore exact for the whole host, regardless
of partitioning. Pages are parsed once for all three steps: candidate generation, counting and removal.
"""

import math
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)

from pagemill.llm.batches import (
    RaggedArray,
    changes,
    lengths_to_offsets,
    make_chunked_udf,
    sorted_distinct,
    sanitize_text,
)
from pagemill.llm.html_blocks import ARTICLE, WRAPPED, parse_blocks
from pagemill.llm.words import hash_ngrams, tokenize_whitespace
from pagemill.scratch import materialize

_PARTITION_KEYS = ("host", "host_pages", "parts", "part")
_PAGE_COLUMNS = "lines string, standings array<byte>, containers array<int>, parents array<int>, headline int"
_PAGE_ARROW_TYPE = pa.struct(
    {
        "lines": pa.string(),
        "standings": pa.list_(pa.int8()),
        "containers": pa.list_(pa.int32()),
        "parents": pa.list_(pa.int32()),
        "headline": pa.int32(),
    }
)

# Minimum average number of pages per partition. With fewer, every passage would become a candidate.
_PARTITION_PAGES = 32

# Minimum fraction of a page's unique text in its main container; lower if the container has the headline.
_MAIN_SHARE, _HEADED_SHARE = 2 / 3, 1 / 4


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a passage of `words` words as boilerplate.

    The passage must occur on at least two pages and at least `share` of its host's pages. Inside article
    markup, where quotations and syndicated paragraphs also repeat, the thresholds are `template_pages`
    and `template_share` instead.
    """

    words: int = 8
    share: float = 0.2
    template_share: float = 0.8
    template_pages: int = 5

    def least_pages(self, host_pages: int) -> int:
        return max(2, math.ceil(self.share * host_pages))


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first `depth` tokens, and a mask of where that prefix changes.

    Uses prefix doubling: each sort ranks twice as many tokens as the previous one.
    """
    keys, prefix_length = tokens, 1
    while True:
        order = np.argsort(keys)
        is_new_prefix = changes(keys[order])
        if prefix_length >= depth or is_new_prefix.all():
            return order, is_new_prefix
        ranks = np.empty(len(tokens), np.int64)
        ranks[order] = np.cumsum(is_new_prefix)
        shift = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[:-shift] |= ranks[shift:]
        prefix_length += shift


def _parse_pages(pages: pa.Array) -> pa.Array:
    parsed = (parse_blocks(html) for html in pages.to_pylist())
    return pa.array(
        [("\n".join(texts), *rest) for texts, *rest in parsed], _PAGE_ARROW_TYPE
    )


def _hash_page_words(pages: pa.Table) -> RaggedArray:
    return tokenize_whitespace(pages["lines"].combine_chunks()).hashes()


def _count_distinct_pages(
    passages: np.ndarray, pages: np.ndarray, passage_count: int
) -> np.ndarray:
    """Count the distinct pages per passage, given the passage index and page index of each occurrence."""
    return np.bincount(
        sorted_distinct(passages << 32 | pages) >> 32, minlength=passage_count
    )


def _build_host_table(key: tuple, **columns: np.ndarray) -> pa.Table:
    num_rows = len(columns["passage"])
    return pa.table(
        {
            name: pa.repeat(value, num_rows)
            for name, value in zip(_PARTITION_KEYS[:-1], key)
        }
        | columns
    )


def _find_candidate_passages(
    rule: BoilerplateRule, key: tuple, pages: pa.Table
) -> pa.Table:
    """Return passages whose relative document frequency in this partition meets the host-level threshold."""
    words = _hash_page_words(pages)
    host_pages = key[1].as_py()
    # Terminate each page with a unique sentinel token so that matches cannot cross page boundaries.
    terminated = RaggedArray(
        np.insert(words.values, words.offsets[1:], np.arange(len(words))),
        lengths_to_offsets(words.lengths + 1),
    )
    order, is_new_prefix = build_suffix_array(terminated.values, rule.words)
    doc_freqs = _count_distinct_pages(
        np.cumsum(is_new_prefix) - 1, terminated.rows[order], 0
    )
    starts = order[is_new_prefix][
        doc_freqs * host_pages >= rule.least_pages(host_pages) * len(words)
    ]
    starts = starts[starts + rule.words < len(order)]
    return _build_host_table(
        key,
        passage=hash_ngrams(
            terminated.cut(starts, np.full(len(starts), rule.words)), rule.words
        ).values,
    )


def _locate_passages(
    rule: BoilerplateRule, pages: pa.Table, passages: pa.Table
) -> RaggedArray:
    """For each word position in each page, return the row index of the passage starting there, or -1."""
    if not len(passages):
        return RaggedArray(np.empty(0, np.int64), np.zeros(len(pages) + 1, np.int64))
    ngrams = hash_ngrams(_hash_page_words(pages), rule.words)
    return ngrams.holding(
        pd.Index(passages["passage"].to_numpy()).get_indexer(ngrams.values)
    )


def _count_candidate_passages(
    rule: BoilerplateRule, key: tuple, pages: pa.Table, candidates: pa.Table
) -> pa.Table:
    matches = _locate_passages(rule, pages, candidates)
    matches = matches.where(matches.values >= 0)
    doc_freqs = _count_distinct_pages(matches.values, matches.rows, len(candidates))
    return _build_host_table(
        key, passage=candidates["passage"].to_numpy(), spread=doc_freqs
    )


def _compute_boilerplate_mask(
    rule: BoilerplateRule, doc_freqs: np.ndarray, host_pages: int, is_article: bool
) -> np.ndarray:
    """Flag boilerplate words, given the highest document frequency of any passage covering each word.

    Duplicate pages also repeat their main content, so boilerplate must have a higher document frequency
    than the page's median word.
    """
    is_template = doc_freqs >= max(2, rule.template_share * host_pages)
    if is_article:
        return (
            is_template
            & (doc_freqs >= rule.template_pages)
            & (doc_freqs > np.median(doc_freqs))
        )
    return doc_freqs > np.quantile(
        doc_freqs if is_template.all() else doc_freqs[~is_template], 0.5, method="lower"
    )


def _remove_boilerplate_runs(
    text: str, is_boilerplate: np.ndarray, min_run_length: int
) -> str:
    """Remove long boilerplate runs from a block. Return an empty string if too few other words remain."""
    if np.count_nonzero(~is_boilerplate) < min(min_run_length, len(is_boilerplate) / 2):
        return ""
    keep = np.ones(len(is_boilerplate), bool)
    for start, stop in np.flatnonzero(
        np.diff(is_boilerplate, prepend=False, append=False)
    ).reshape(-1, 2):
        keep[start:stop] = stop - start < min_run_length
    return " ".join(compress(text.split(" "), keep))


def _strip_block_boilerplate(
    rule: BoilerplateRule,
    texts: list[str],
    is_selected: list[bool],
    passage_freqs: np.ndarray,
    host_pages: int,
    is_article: bool,
) -> list[str]:
    """Strip boilerplate from each block.

    `passage_freqs` holds the document frequency of the passage starting at each word.
    """
    padded = np.pad(passage_freqs, rule.words - 1, constant_values=1)
    doc_freqs = np.lib.stride_tricks.sliding_window_view(padded, rule.words).max(axis=1)
    word_counts = np.array([text.count(" ") + 1 for text in texts])
    word_mask = np.repeat(is_selected, word_counts)
    is_boilerplate = RaggedArray(
        np.zeros(len(doc_freqs), bool), lengths_to_offsets(word_counts)
    )
    is_boilerplate.values[word_mask] = _compute_boilerplate_mask(
        rule, doc_freqs[word_mask], host_pages, is_article
    )
    return [
        _remove_boilerplate_runs(text, is_boilerplate[block], rule.words)
        for block, text in enumerate(texts)
    ]


def _in_main_container(page: dict, sizes: list[int]) -> list[bool]:
    """Return whether each block is in the innermost container holding most of the text, measured by `sizes`."""
    parents = page["parents"]
    totals = np.bincount(page["containers"], sizes, len(page["parents"])).tolist()
    for container in range(len(parents) - 1, 0, -1):
        totals[parents[container]] += totals[container]
    main_container = max(
        container
        for container, total in enumerate(totals)
        if total >= _MAIN_SHARE * totals[0]
    )
    if page["headline"] >= 0:
        headline_container = page["containers"][page["headline"]]
        if (
            _HEADED_SHARE * totals[0]
            <= totals[headline_container] - sizes[page["headline"]]
            < _MAIN_SHARE * totals[0]
        ):
            main_container = headline_container
    subtree = {main_container}
    for container, parent in enumerate(parents):
        if parent in subtree:
            subtree.add(container)
    return [container in subtree for container in page["containers"]]


def _extract_main_text(
    rule: BoilerplateRule, page: dict, passage_freqs: np.ndarray, host_pages: int
) -> str:
    best_rank = max(page["standings"], default=0)
    if best_rank < WRAPPED:
        return ""
    texts, is_article = page["lines"].split("\n"), best_rank in (WRAPPED, ARTICLE)
    is_selected = [rank == best_rank for rank in page["standings"]]
    if passage_freqs.max(initial=1) > 1:
        texts = _strip_block_boilerplate(
            rule, texts, is_selected, passage_freqs, host_pages, is_article
        )
    texts = [text * keep for text, keep in zip(texts, is_selected)]
    if not is_article:
        in_main = _in_main_container(page, [len(text) for text in texts])
        texts = [
            text
            for block, text in enumerate(texts)
            if in_main[block] or block == page["headline"]
        ]
    return "\n\n".join(filter(None, texts))


def _strip_partition_boilerplate(
    rule: BoilerplateRule, key: tuple, pages: pa.Table, passage_counts: pa.Table
) -> pa.Table:
    host_pages = key[1].as_py()
    frequent_passages = passage_counts.filter(
        pc.field("spread") >= rule.least_pages(host_pages)
    )
    matches = _locate_passages(rule, pages, frequent_passages)
    passage_freqs = matches.holding(
        np.append(frequent_passages["spread"].to_numpy(), 1)[matches.values]
    )
    layouts = pages.select(_PAGE_ARROW_TYPE.names).to_pylist()
    texts = [
        _extract_main_text(rule, page, passage_freqs[row], host_pages)
        for row, page in enumerate(layouts)
    ]
    return pages.select(["key", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def _replicate_to_partitions(host_df: DataFrame) -> GroupedData:
    return host_df.withColumn("part", expr("explode(sequence(0, parts - 1))")).groupBy(
        *_PARTITION_KEYS
    )


def extract_main_texts(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    *,
    rule: BoilerplateRule = BoilerplateRule(),
    part_bytes: int = 1 << 18,
) -> DataFrame:
    """Return `key`, url and text, where text is the page's content blocks in order, separated by blank lines.

    Each input row yields one output row, including duplicates, and long pages are not truncated. A null,
    empty or boilerplate-only page yields an empty string. Pages whose URL is null or has no host are grouped
    as one host. `part_bytes` is the target HTML size per suffix array and does not affect the result.
    """
    host = lower(regexp_extract(sanitize_text(url), "://([^/?#]*)", 1))
    raw = pages.select(key, url, host, html).toDF("key", "url", "host", "html")
    num_partitions_sql = f"greatest(1, least(ceil(sum(nvl(octet_length(html), 0)) / {part_bytes}), count(*) DIV {_PARTITION_PAGES}))"
    host_stats = materialize(
        raw.groupBy("host").agg(
            count("*").alias("host_pages"), expr(num_partitions_sql).alias("parts")
        )
    )

    parsed = raw.withColumn(
        "page",
        make_chunked_udf(lambda: _parse_pages, _PAGE_COLUMNS)(sanitize_text("html")),
    )
    joined = parsed.select("key", "url", "host", "page.*").join(host_stats, "host")
    salted = joined.withColumn("part", pmod(xxhash64("key", "url", "lines"), "parts"))
    # Repartition explicitly; after a shuffle join, Spark would otherwise keep all of a host's partitions in one task.
    by_partition = salted.repartition(*_PARTITION_KEYS).groupBy(*_PARTITION_KEYS)

    passage_schema = "host string, host_pages long, parts long, passage long"
    candidates = by_partition.applyInArrow(
        lambda group_key, group: _find_candidate_passages(rule, group_key, group),
        passage_schema,
    ).distinct()
    partial_counts = by_partition.cogroup(
        _replicate_to_partitions(candidates)
    ).applyInArrow(
        lambda group_key, group, passages: _count_candidate_passages(
            rule, group_key, group, passages
        ),
        f"{passage_schema}, spread long",
    )
    passage_counts = partial_counts.groupBy(*_PARTITION_KEYS[:-1], "passage").agg(
        F.sum("spread").alias("spread")
    )
    output_schema = raw.select(
        "key", "url", lit(None).cast("string").alias("text")
    ).schema.toNullable()
    stripped = by_partition.cogroup(
        _replicate_to_partitions(passage_counts)
    ).applyInArrow(
        lambda group_key, group, passages: _strip_partition_boilerplate(
            rule, group_key, group, passages
        ),
        output_schema,
    )
    return stripped.toDF(key, "url", "text")
