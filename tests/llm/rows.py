"""Small tables that the tests of the training-data operators build, odd rows included."""

import random

WORDS = "river stone cloud amber quiet lantern meadow copper winter signal harbor velvet orchard thunder marble".split()


def prose(seed, n=60):
    pick = random.Random(seed)
    words = [pick.choice(WORDS) + pick.choice(["", "s", "ly", "ing", "er"]) for _ in range(n)]
    return " ".join(w + (". " if i % 9 == 8 else "") for i, w in enumerate(words)).strip()


def documents(spark, rows):
    """doc_id, text, source and columns whose names the operators use themselves."""
    rows = [(i, t, s, 1, "x", 2.5, [7]) for i, t, s in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id long, key string, score double, ids array<int>")


def odd_documents(spark):
    """Nulls everywhere, empty and blank texts, a very long word and text, repeated rows and ids."""
    rows = [(1, prose(1), "a"), (1, prose(1), "a"), (1, prose(2), None), (2, None, "a"), (3, "", "b"), (4, " \n\t ", "b"), (None, prose(3), None), (None, None, None)]
    return documents(spark, rows + [(5, "é" * 3000 + " Ünï 你好 🙂", "c"), (6, "lantern " * 20000, "c"), (7, prose(1) + " extra", "a")])
