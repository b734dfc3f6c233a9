"""Synthetic table rows covering the edge cases that the queries must handle."""

import math

from tests.builders import timestamp_at, make_feature_rows, make_model_row

JOBS = [
    (1, "s3a://b/src/", "s3a://b/dst//", "s3a://b/dst-ck", 2, None),
    (2, "s3a://b/one.txt", "/a/dst", "/a/x/../dst/./ck", None, 0),
    (3, "/a/src", " \t", "/a", -1, -1),
    (4, "/a/src", "/a/Src", "\n ", 0, 1),
    (5, "/a/src", "/a/src/../src/in", None, None, None),
    (6, "/a/src", "/b", "/../../a", None, None),
    (7, "", None, "", None, None),
]
LISTING = [
    (1, "s3a://b/src/top.txt", 102_400, 5, timestamp_at(0)),
    (1, "s3a://b/src/top.txt", 102_400, 5, timestamp_at(0)),
    (1, "s3a://b/src/Top.txt", 0, None, timestamp_at(0)),
    (1, "s3a://b/src/\U0001f331", 7, -5, timestamp_at(1)),
    (1, "s3a://b/src/\uff5a", 7, 1_700_000_000_000, timestamp_at(1)),
    (1, "s3a://b/src/d/", 0, 9, timestamp_at(0)),
    (1, "s3a://b/src/d/no/row/f", 20 * 1024**3, 6, timestamp_at(0)),
    (1, "s3a://b/src/d.txt", 1, 6, timestamp_at(0)),
    (1, "s3a://b/src/e/", 0, None, timestamp_at(0)),
    (1, "s3a://b/src/e/inner/", 0, None, timestamp_at(0)),
    (1, "s3a://b/src2/outside", 1, 1, timestamp_at(0)),
    (2, "s3a://b/one.txt", 3, 1, timestamp_at(0)),
    (4, "/a/src/big", 204_800, 1, timestamp_at(0)),
    (4, "/a/src/d/", 0, None, timestamp_at(0)),
    (99, "no-slash", 1, 1, timestamp_at(0)),
    (99, "s3a://b/src/d/", 0, None, timestamp_at(0)),
]
LEDGER = [
    (1, "s3a://b/src/top.txt", "5", timestamp_at(1)),
    (1, "s3a://b/src/top.txt", "4", timestamp_at(2)),
    (1, "s3a://b/src/Top.txt", "", timestamp_at(1)),
    (1, "s3a://b/src/\U0001f331", "-5", timestamp_at(1)),
    (1, "s3a://b/src/\uff5a", "17000", timestamp_at(9999)),
    (1, "s3a://b/src/d.txt", "6", timestamp_at(3)),
    (1, "s3a://b/src/d.txt", "10", timestamp_at(3)),
    (1, "s3a://b/src/d/no/row/f", "06", timestamp_at(3)),
    (1, "s3a://b/src/gone", "1", timestamp_at(3)),
    (1, "s3a://b/src/d/", "9", timestamp_at(3)),
    (4, "/a/src/big", "1", timestamp_at(3)),
]
ZERO_LOGITS = [0.0] * 10
OUTPUTS = [
    (1, 1, 0, 0, 1, 1, [1000.0, *ZERO_LOGITS[1:]], timestamp_at(0)),
    (1, 1, 0, 0, 1, 1, [1000.0, *ZERO_LOGITS[1:]], timestamp_at(0)),
    (2, 1, 0, 1, 1, 0, [-0.0, *ZERO_LOGITS[1:]], timestamp_at(0)),
    (3, 1, 0, 0, 2, 2, [1.0, 3.0, 3.0, *ZERO_LOGITS[3:]], timestamp_at(0)),
    (4, 1, 1, 0, 1, 0, ZERO_LOGITS, timestamp_at(0)),
    (5, 1, 1, 1, 1, 0, [math.nan, *ZERO_LOGITS[1:]], timestamp_at(0)),
    (6, 2, 0, 0, 1, None, ZERO_LOGITS, timestamp_at(0)),
    (7, 2, 0, 0, 2, 10, ZERO_LOGITS, timestamp_at(0)),
    (8, 2, 0, 0, 3, -1, ZERO_LOGITS, timestamp_at(0)),
    (9, 2, 0, 0, 4, 1, None, timestamp_at(0)),
    (10, 2, 0, 0, 5, 1, [None, *ZERO_LOGITS[1:]], timestamp_at(0)),
    (11, 2, 0, 0, 6, 1, [-math.inf, *ZERO_LOGITS[1:]], timestamp_at(0)),
    (12, 2, 0, 0, 7, 9, ZERO_LOGITS[1:], timestamp_at(0)),
    (13, 3, 0, 0, 1, 1, [3e38, -3e38, *ZERO_LOGITS[2:]], timestamp_at(0)),
    (14, 3, 4, 0, 1, 0, [1e30] * 10, timestamp_at(0)),
    (15, 3, 5, 0, 1, 0, ZERO_LOGITS, timestamp_at(0)),
    (16, 77, 0, 0, 1, 0, ZERO_LOGITS, timestamp_at(0)),
]
RUNS = [
    (1, 1, "a", None, 1, 32, 32, 3, "FINISHED", timestamp_at(0), timestamp_at(1.51)),
    (2, 1, "", None, 1, 32, 32, 3, "FINISHED", timestamp_at(0), timestamp_at(4)),
    (3, 1, None, None, 4, 32, 16, 2, "FINISHED", timestamp_at(-5), timestamp_at(-4)),
    (4, 2, "a", None, 2, None, None, 1, "FINISHED", timestamp_at(0), timestamp_at(1)),
    (5, 2, "a", None, 1, None, None, 1, "FINISHED", timestamp_at(0), timestamp_at(0)),
    (6, 2, "a", None, 1, None, None, 0, "FINISHED", timestamp_at(0), timestamp_at(1)),
    (
        7,
        2,
        "a",
        None,
        None,
        None,
        None,
        1,
        "FINISHED",
        timestamp_at(0),
        timestamp_at(1),
    ),
    (8, 2, "a", None, 1, None, None, 1, "RUNNING", timestamp_at(0), None),
]
IMAGE_NAMES = [
    "train/c2/a.PNG",
    "train/c10/deep/er/.b.jpeg",
    "train/c10/notes.txt",
    "val/Z/a.webp",
    "val/\U0001f331/a.bmp",
    "val/\uff5a/a.bmp",
    "train/text/a.png.txt",
    "train/loose.png",
    "Train/c2/a.png",
]

EDGE_CASE_TABLES = {
    "copy_jobs": JOBS,
    "store_listing": LISTING,
    "copy_ledger": LEDGER,
    "validation_outputs": OUTPUTS,
    "training_runs": RUNS,
    "sample_features": make_feature_rows(50),
    "saved_models": [make_model_row(3), make_model_row(1)],
    "image_files": [(name, b"", 0) for name in IMAGE_NAMES],
}
