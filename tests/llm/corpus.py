"""Synthetic test data and helpers for building corpus tables."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pagemill.llm.queries import CORPUS_TABLES

_SYLLABLES = "ka lo mi ter sun va ri pe nol du sa ge bro tä chu wen".split()
_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}

# Edge cases: null and empty text, assorted whitespace, multi-byte characters and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "a\x00b \x1c c\x85d\xa0 \xa0e \u2003 f \u3000",
    "İstanbul'ȺK ſ ß ÄÖÜ",
    "😀 汉字 and 👩‍👩‍👧 e\u0301",
    "x" * 700_000,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random words of one to four syllables, so that a few words are frequent and most are rare."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of the text with words randomly replaced, deleted or inserted."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(spark, texts):
    """Create a (doc_id, text) DataFrame from such pairs, or from plain texts with IDs assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df, *names):
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def write_corpus(folder, **tables):
    """Write the corpus tables to Parquet from tuples, which may omit trailing columns. Omitted tables are empty."""
    for name, ddl in CORPUS_TABLES.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in map(str.split, ddl.split(","))
            }
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(folder, f"{name}.parquet")
        )
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def expected_components(node_ids, edges):
    """Return (node ID, smallest ID in its connected component, degree) for each node."""
    components = {node: {node} for node in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    degrees = Counter(node for edge in edges for node in edge)
    return [(node, min(components[node]), degrees[node]) for node in node_ids]
