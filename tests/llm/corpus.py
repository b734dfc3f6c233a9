"""Small test corpora. All text is synthetic."""

import random

from tests.support import read_table_rows
from trainyard.tasks import merge_schemas, create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"


def random_text(seed, num_words, alphabet="etaoinshrdlu"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = {
    -(1 << 63): random_text(1, 60),
    -5: None,
    0: "",
    1: " \t\r\n\x0b\x0c",
    2: "x",
    3: "Two words",
    4: "TWO WORDS",
    5: "12345 !!! ###",
    6: "École ÉCOLE straße İstanbul 中文 \U0001f600\u00a0\u2028\x00\x1c\x85" * 9,
    7: "a" * 700,
    8: "ab" * 40 + "\n" + random_text(1, 60),
    9: random_text(2, 3000),
    (1 << 63) - 1: random_text(1, 60),
}


def make_df(spark, rows, schema=DOCUMENT_SCHEMA):
    column_names = merge_schemas(schema).names
    return create_local_dataframe(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def load_texts(tables_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(tables_dir, "documents")
    }


def to_utf8(text):
    return (text or "").encode()
