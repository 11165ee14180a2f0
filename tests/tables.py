"""Where the test tables are."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["transactions", "transactions_v2", "members", "user_logs", "train", "ext_labels", "cohort_lines"]


def folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)
