import random

import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up texts with odd rows: nulls, empty and very long texts, repeated rows and ids, an extra
    column."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeéñß") for _ in range(rnd.randint(2, 9))) for _ in range(3000)]

    def text(n):
        return " ".join(rnd.choice(words) for _ in range(n))

    passage = text(120)
    rows = [(i, text(rnd.randint(5, 400)), "en", f"s{i % 2}", 1) for i in range(60)]
    rows += [(100, None, None, None, 1), (101, "", "en", "s0", 1), (102, " \n\t ", "en", "s0", 1), (103, "a", "en", "s1", 1), (None, text(30), "de", "s1", 1)]
    rows += [(200, text(30_000), "en", "s0", 1), (201, "x" * 50_000, "en", "s0", 1)]
    rows += [(300 + i, f"{text(50)} {passage} {text(50)}", "en", "s0", 1) for i in range(12)]
    rows += [(400, rows[3][1], "en", "s0", 1), (401, rows[3][1] + " end", "en", "s0", 1), rows[4], (5, text(40), "en", "s1", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copy int")
