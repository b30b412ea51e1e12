import pytest

from clicktrail.llm.rows import BLOOM_FILTER_WORDS, split_by_ids
from tests.llm.corpus import docs_table, with_clashing_columns
from tests.support import physical_plan, rows


@pytest.mark.parametrize(
    "n_words, most_doubtful", [(1, 1002), (BLOOM_FILTER_WORDS, 102)]
)
def test_bloom_filter_preserves_rows_and_has_no_false_negatives_even_when_saturated(
    spark, n_words, most_doubtful
):
    docs = docs_table(
        spark, [*((doc_id, "a") for doc_id in range(-500, 500)), (0, None), (None, "b")]
    )
    docs = with_clashing_columns(
        docs.selectExpr("int(doc_id) AS doc_id", "text"), "word", "bit", "bits"
    )
    candidates, unmatched = split_by_ids(
        docs, spark.range(-500, 500, 10).toDF("doc_id"), n_words
    )

    assert rows(candidates.union(unmatched)) == rows(docs)
    assert unmatched.filter("doc_id % 10 = 0").count() == 0
    assert 101 <= candidates.count() <= most_doubtful
    assert "hashpartitioning" not in physical_plan(candidates) + physical_plan(
        unmatched
    )


def test_empty_id_table_yields_no_candidates(spark):
    candidates, unmatched = split_by_ids(
        docs_table(spark, ["a", None]), spark.range(0).toDF("doc_id")
    )
    assert (candidates.count(), unmatched.count()) == (0, 2)
