"""Small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import functions as F

from tallyhouse.runtime import local_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n",
    "a",
    "\t\x0b\x0c\r",
    "\x00",
    "😀 é\N{NO-BREAK SPACE}İ 中文",
    "12 34 !?",
]


def generate_text(
    seed,
    num_words,
    syllables=("th", "er", "on", "ing", "ble", "sh", "é", "ou", "st", "an"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows, partitions=3):
    """Build a DataFrame of ``doc_id`` and ``text`` from (id, text) pairs, or from texts using their index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return local_frame(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def with_conflicting_columns(docs, column_names):
    """Add the given columns to ``docs``, plus one whose name needs quoting. Each holds its own name as a literal."""
    return docs.withColumns(
        {name: F.lit(name) for name in [*column_names.split(), "odd.name"]}
    )


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
