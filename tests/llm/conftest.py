"""Small document tables with odd rows, all made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    draw = random.Random(5)
    words = "the of and to in river stone walks slowly under bright morning lights while we sing".split()
    made = {i: "\n".join(" ".join(draw.choices(words, k=draw.randint(3, 40)))
                         for _ in range(draw.randint(1, 6))) for i in range(40)}
    shared = "This notice stands in very many of the documents here"
    for i in range(0, 12, 2):
        made[i] += f"\n  {shared.upper() if i % 4 else shared}  \nsmall\nsmall"
    made[40], made[41] = None, ""
    made[42] = made[3]                                  # an exact copy
    made[43] = made[4] + " almost"                      # a near copy
    made[44] = "one two three " * 5000                  # very long and repetitive
    made[45] = "ÉCOLE # $$ école\n\n\t \nÉCOLE # $$ école"
    made[46] = "!!! ??? 123"
    return made


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table, with a null in every other column and clashing extra columns."""
    rows = [(i, text, None if i == 7 else "en", None if i == 8 else f"s{i % 3}", None)
            for i, text in texts.items()]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", "'x' as n_lines", "'x' as score", "'x' as node", "'x' as tokens").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
