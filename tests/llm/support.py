"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
WORDS = [
    prefix + suffix
    for prefix in "ba de fi go hu ké lo mü na".split()
    for suffix in "lmnprstvz"
]
# Nonsense words that stand in for insults.
INSULTS = ["grokk", "snarf", "blurgh", "drekky"]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """block bucket cell component copy count draw epoch fingerprint host identity index key
    label place rank role row score shard shards size slot taken target task token_ids""".split()


def prose(draw: random.Random, words: int) -> str:
    return " ".join(draw.choices(WORDS, k=words))


def junk(draw: random.Random, words: int) -> str:
    return " ".join(f"{word.upper()}!!!" for word in draw.choices(WORDS, k=words))


def add_insults(draw: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(max(len(words) // 30, 2)):
        words.insert(draw.randrange(len(words) + 1), draw.choice(INSULTS))
    return " ".join(words)


def make_document(doc_id, text, source="web") -> tuple:
    return doc_id, text, "xx", source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Build documents with nulls in each column, blank and long text, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_doc = make_document(-7, prose(rng, 30))
    return [
        (None,) * 5,
        make_document(-1, None),
        make_document(-2, ""),
        make_document(-3, " \t\n\x0b\x0c\r"),
        make_document(-4, "One"),
        make_document(-5, "ÉCOLE İİ a\u00a0b\u2003c\x1cd 👍🏽 e\u0301 \0 日本語", None),
        make_document(-6, prose(rng, 60_000)),
        duplicate_doc,
        duplicate_doc,
        make_document(-7, prose(rng, 30), "books"),
        make_document(None, prose(rng, 30)),
        make_document(None, prose(rng, 30), None),
    ]


def make_labelled_corpus(size: int = 500) -> tuple[list[tuple], list[tuple]]:
    """Build documents and their labels. Every seventh is low quality and every sixth is toxic."""
    rng, documents, labels = random.Random(1), [], []
    for doc_id in range(size):
        is_low_quality = doc_id % 7 == 0
        is_toxic = doc_id % 6 == 0
        text = (junk if is_low_quality else prose)(rng, rng.randint(30, 150))
        text = add_insults(rng, text) if is_toxic else text
        documents.append(make_document(doc_id, text, f"site {doc_id % 4}"))
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return documents, labels


def table(spark, name: str, rows):
    """Build a corpus DataFrame with extra columns to expose column name collisions."""
    extra_columns = {
        column: create_map(lit("made"), lit("up"))
        for column in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    }
    return make_df(spark, rows, SCHEMAS[name]).withColumns(extra_columns)


def write_corpus(folder: Path, **rows_by_table) -> str:
    """Write all corpus tables to ``folder``. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to its connected component by brute-force comparison of all pairs."""
    components = {node: {node} for node in nodes}
    for src in components:
        for dst in components:
            if components[src] is not components[dst] and has_edge(src, dst):
                merged = components[src] | components[dst]
                components.update(dict.fromkeys(merged, merged))
    return components
