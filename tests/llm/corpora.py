"""Small test corpora and DataFrame helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi ne su ta ri po ve da ñu ço é ба 語 an er in".split()

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n",
    "one",
    "One  two",
    "one two\x0bTHREE",
    "\x00",
    "é語😀 İK x",
]
EDGE_CASE_TEXTS += ["ab " * 400, "z" * 700]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def perturb_text(text: str, n_edits: int, seed: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"new{rng.randrange(10**6)}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def mixed_corpus() -> list[str | None]:
    """Return a mix of unique texts, exact duplicates, near-duplicates, shared passages and edge cases."""
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    return [
        *(generate_text(100 + n, 5 + 9 * n) for n in range(25)),
        *(perturb_text(base, n % 9, n) for n in range(60)),
        *(
            f"{generate_text(200 + n, n)} {passage} {generate_text(300 + n, 40 - n)}"
            for n in range(40)
        ),
        base.upper(),
        f"{generate_text(3, 50)} and {generate_text(3, 50)}",
        *EDGE_CASE_TEXTS,
    ]


def make_docs_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several columns as tuples, ordered by ``doc_id``."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values, strict=True))


def read_sample_table(sample_dir: Path, name: str = "documents") -> dict[str, list]:
    """Read a sample table into a dict of columns, with rows sorted by the first column."""
    table = pq.read_table(sample_dir / f"{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pydict()
