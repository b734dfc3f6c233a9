import pytest

from tests.support import collect_by_key, physical_plan
from trainyard.llm.survivors import select_retained_rows
from trainyard.scratch import materialize
from trainyard.session import overridden


@pytest.mark.parametrize(
    "stays", ["text % 100 != 0", "text % 100 = 0"], ids=["most", "few"]
)
def test_avoids_shuffling_texts_when_few_rows_are_retained_or_dropped(spark, stays):
    docs = materialize(
        spark.range(20_000).selectExpr("xxhash64(id) doc_id", "string(id) text")
    )
    retained_keys_df = docs.filter(stays).selectExpr("doc_id", "length(text)")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        retained_df = select_retained_rows(
            docs, retained_keys_df, lambda text: (len(text),), "doc_id", "text"
        )
        plan_parts = physical_plan(retained_df).split("FileScan")
        assert "Exchange hashpartitioning" not in plan_parts[0]
        assert collect_by_key(retained_df, "doc_id") == collect_by_key(
            docs.filter(stays), "doc_id"
        )
