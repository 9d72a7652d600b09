"""Small test corpora. All text defined here is synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.support.frames import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "row_hash",
    "row_no",
    "id",
    "copies",
    "times",
    "repeats",
    "size",
    "length",
    "content",
    "lines",
    "line",
    "dropped",
    "kept",
    "kept_text",
    "owner",
    "matches",
    "score",
    "host",
    "piece",
    "start",
    "offset",
    "weight",
    "payload",
    "rank",
    "slice_no",
    "col",
)
NO_BROADCAST = {
    "spark.jewelcase.maxBroadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, a few of them frequent and most rare."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ri",
        "mon",
        "el",
        "ous",
        "ba",
        "ki",
        "nu",
        "sé",
        "lo",
        "ver",
        "id",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def doc(
    doc_id: int | None, text: str | None, source: str | None = "web", lang="en"
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    return [
        doc(9001, None, None, None),
        doc(9002, ""),
        doc(9003, " \t\r\n\v\f", None),
        doc(None, generate_text(9004, 30)),
        doc(None, None),
        *[doc(9005, generate_text(9005, 40), "Zeta")] * 3,
        doc(9006, generate_text(9006, 25)),
        doc(9006, generate_text(9007, 35), "älv"),
        doc(-7, "one"),
        doc(9008, "ÉCOLE   İstanbul 😀 é \x00 \x1c \x85 ΟΔΟΣ"),
        doc(2**62, generate_text(9009, 60_000)),
    ]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, rows: list[tuple]):
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3, "doc_id")
    )


def read_parquet_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def null_last(value) -> tuple:
    return value is None, value or 0


def classes_by_brute_force(ids: list[int | None], is_linked) -> list[tuple]:
    """Find connected components by comparing all pairs; return ``id, class_id, n_links`` per row."""
    neighbors = [[] for _ in ids]
    for a in range(len(ids)):
        for b in range(a):
            if is_linked(a, b):
                neighbors[a].append(b)
                neighbors[b].append(a)
    rows = []
    for start, row_id in enumerate(ids):
        visited, stack = {start}, [start]
        while stack:
            unvisited = set(neighbors[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        rows.append(
            (
                row_id,
                min((ids[i] for i in visited), key=null_last),
                len(neighbors[start]),
            )
        )
    return rows
