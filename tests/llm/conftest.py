import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents with unique IDs and extra columns that collide with operator column names."""
    colliding_cols = [
        "count",
        "value",
        "row",
        "id",
        "score",
        "fingerprint",
        "kept",
        "key",
        "a.b",
    ]
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in colliding_cols)]
    )
    return make_df(
        spark, [(*row, *colliding_cols) for row in EDGE_CASE_TEXTS.items()], schema
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_df(spark, [], f"{DOCUMENT_SCHEMA}, lang string, source string")
