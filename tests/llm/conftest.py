"""A local Spark session and made-up documents for the corpus operators."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns whose names the operators use themselves.
CLASHING = {"size": "7", "code": "'x'", "shard": "1", "count": "2L", "target": "0.5", "copies": "9", "component_id": "3L", "kept": "false"}


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="prepframe-llm-tests-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def made_up_texts() -> list[str | None]:
    """Invented texts for the tests: words, copies, near copies, blanks, nulls and one long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 8))) for _ in range(400)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    texts += texts[:20] + [texts[3]] * 40
    for text in texts[5:25]:
        own = text.split()
        own[draw.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
    return texts + [None, None, "", " ", "\t\n", " ", "A", "a", "Zwei  Worte", "\x00", "x" * 30_000,
                    " ".join(draw.choices(words, k=20_000))]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with extra columns, nulls in every column, and a row that occurs twice."""
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}", None) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame([*rows, rows[2]], SCHEMA)
    return docs.selectExpr("*", *[f"{value} AS {name}" for name, value in CLASHING.items()]).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
