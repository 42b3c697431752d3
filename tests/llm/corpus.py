"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from courtline.runtime.scratch import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"
CLASHING_COLUMNS = (
    "block shard row id ids piece position identity fingerprint score rate copy copies first "
    "n_words n_removed kept input_0 carried_0 shielded_0 shielded_1 with.dot"
).split()


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return create_small_dataframe(spark, rows, schema)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


def with_clashing_columns(docs):
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("mine")))


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnopé") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, empty and very long texts, shared passages, and duplicate texts, rows and ids."""
    shared_passage = random_text(1, 120)
    repeated_passage = random_text(2, 90)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (-5, f"{random_text(3, 30)}\n{shared_passage}\n\n{random_text(4, 30)}"),
        (
            6,
            f"  {random_text(5, 5)}\t{shared_passage.replace(' ', '  ', 7)} {random_text(6, 20)}\n",
        ),
        (7, shared_passage),
        (8, f"{repeated_passage} {random_text(7, 10)} {repeated_passage}"),
        (9, "ha " * 700),
        (10, "ha " * 20 + " 漢字 🏀\x00 ÉCOLE İ\x1f"),
        (11, random_text(8, 100)),
        (11, random_text(8, 100)),
        (11, random_text(9, 100)),
        (None, random_text(9, 100)),
        (None, random_text(10, 100)),
        (None, None),
        (2**62 + 1, f"{random_text(11, 60_000)} {shared_passage}"),
        (2**62 + 2, "x" * 70_000),
    ]


def skewed_rows() -> list[tuple[int | None, str | None]]:
    """Return rows where a third are all null and a third duplicate one row with a shared passage."""
    passage = random_text(1, 90)
    unique_rows = [
        (n, f"{random_text(n + 9, 60)} {passage if n % 50 == 0 else ''}")
        for n in range(200)
    ]
    return unique_rows + [(7, f"{random_text(2, 20)} {passage}"), (None, None)] * 200


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
