"""Test that multi-stage operators return the same rows when every input task fails once and is retried."""

import random

import pytest
from pyspark import TaskContext

from pagemill.llm.boilerplate import extract_main_texts
from pagemill.llm.decontamination import contamination_report
from pagemill.llm.jaccard import jaccard_join
from pagemill.llm.simhash import hamming_join, simhash
from pagemill.llm.toxicity import drop_toxic, train_chain
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_near_duplicate, generate_text


def without_toxic(docs):
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 = 0) AS toxic")
    return drop_toxic(docs, train_chain(docs, labels, ["toxic"]), ["toxic"])


OPERATORS = {
    "jaccard": lambda docs: jaccard_join(docs).classes(),
    "simhash": lambda docs: hamming_join(
        docs.withColumn("fingerprint", simhash("text"))
    ).classes(),
    "boilerplate": lambda docs: extract_main_texts(
        docs.selectExpr("doc_id AS page_id", "'x://y' AS url", "text AS html")
    ),
    "decontamination": lambda docs: contamination_report(
        docs,
        docs.where("doc_id < 3").selectExpr(
            "0 AS item_id", "text AS question", "'' AS answer"
        ),
    ).drop("item_ids"),
    "toxicity": without_toxic,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    rng = random.Random(1)
    base_texts = [generate_text(rng, 100) for _ in range(10)]
    docs = documents(
        spark,
        [make_near_duplicate(rng, text, rng.randrange(3)) for text in base_texts * 6],
    )
    flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    assert_same_rows(OPERATORS[name](flaky_docs), collect_rows(OPERATORS[name](docs)))
