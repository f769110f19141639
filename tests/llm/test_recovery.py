"""Check that results are unchanged when Spark recomputes them from shared storage alone."""

import random

import pytest

from tests.llm.corpora import documents, mutate_text, generate_text, sorted_rows
from tests.test_executor_loss import simulate_executor_loss
from tillroll.llm.exact_dedup import find_copies
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.llm.ngram_model import TrigramLearner
from tillroll.llm.packing import pack_documents
from tillroll.llm.personal_data import mask_personal_data
from tillroll.llm.vector_search import DualTreeSearch


def nearest_neighbours(docs):
    vectors = docs.selectExpr(
        "doc_id AS vec_id", "array(doc_id % 7 - 3, n_chars % 11 - 5) AS vector"
    )
    return DualTreeSearch(k=1, leaf_size=8, tree_rows=40).top_k(vectors, vectors)


OPERATORS = {
    "exact_dedup": find_copies,
    "jaccard_join": JaccardJoin().components,
    "packing": pack_documents,
    "personal_data": lambda docs: mask_personal_data(
        docs.selectExpr("doc_id", "text || ' 10.0.0.' || doc_id AS text")
    ),
    "scoring": lambda docs: TrigramLearner().fit(docs).score(docs),
    "vector_search": nearest_neighbours,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_recomputed_result_is_unchanged(spark, as_if_large, name):
    rng = random.Random(1)
    base_text = generate_text(rng, 300)
    result = OPERATORS[name](
        documents(
            spark,
            [(n, mutate_text(rng, base_text, n % 3 * n // 20)) for n in range(200)],
            5,
        )
    )
    rows_before = sorted_rows(result)
    simulate_executor_loss(spark)
    spark._jvm.System.gc()
    assert len(rows_before) == 200 and sorted_rows(result) == rows_before
