"""Check the physical plans of the corpus transformations, including intermediate writes, for disallowed operators."""

import re

import pytest

from clicktrail.llm.chat import conversation_digests, build_prefix_target_examples
from clicktrail.llm.license_templates import common_templates
from clicktrail.llm.licenses import scan_licenses
from clicktrail.llm.line_dedup import dedup_lines
from clicktrail.llm.queries import documents_without_repeated_lines
from clicktrail.llm.sharding import shuffle_into_shards
from tests.llm.corpus import docs_table
from tests.support import physical_plan, find_slow_operators

BUILT_IN_ONLY = {
    "chat": lambda df: conversation_digests(build_prefix_target_examples(df)),
    "lines": dedup_lines,
    "licenses": lambda df: scan_licenses(df, common_templates(df.sparkSession)),
    "shards": lambda df: shuffle_into_shards(df, 2),
}


@pytest.mark.parametrize("name", BUILT_IN_ONLY)
def test_plans_have_no_python_operators_or_cartesian_joins(spark, written_plans, name):
    df = docs_table(spark, ["a"]).selectExpr(
        "*", "'a/b' AS path", "1 AS conv_id", "0 AS turn", "'user' AS role"
    )
    written_plans.append(physical_plan(BUILT_IN_ONLY[name](df)))
    assert (
        find_slow_operators(written_plans)
        == re.findall("Python|Pandas|Arrow|ExistingRDD", "".join(written_plans))
        == []
    )


def test_line_dedup_query_has_no_python_operators(spark, written_plans, folder):
    docs_table(spark, ["a line", "a line\nanother"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    cleaned = documents_without_repeated_lines(spark, folder)
    assert [row[1:] for row in sorted(cleaned.collect())] == [
        ("a line", 0),
        ("another", 7),
    ]
    assert (
        re.findall(
            "Python|Pandas|Arrow", "".join([*written_plans[1:], physical_plan(cleaned)])
        )
        == []
    )
