"""Test helpers for building small corpora. All texts are synthetic."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, which may collide with input columns.
CONFLICTING_COLUMN_NAMES = """id label row size shard slot key tie x0 one kept rows block blocks epoch draw budget weight part run
    place ids n_tokens n_words matches score fingerprint pivot copies vector payload content original rejected_by
    advantage phrase occurrences partition leaf tree level position serial copy first _digest _range _serial""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Ünïcödé ΣΊΣΥΦΟΣ 😀😀 no\N{NO-BREAK SPACE}break\N{IDEOGRAPHIC SPACE}wide \x00 \x1f\x85 İ",
    "a line\r\na line\r\n\n \n \na line\n",
    "x" * 5_000,
    "it's   <|endoftext|>  \\ 'll\n\n  done.  ",
]


def prose(seed: int, words: int) -> str:
    """Generate sentences of random pseudo-words. Each seed produces a different text."""
    rng = Random(seed)
    syllables = "ka lo mi ren tu sha bel or iq wen da po".split()
    pseudo_words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in pseudo_words
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with unique placeholders."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build documents with typical, edge-case, very long and duplicate texts, and nulls in every column but the ID."""
    texts = (
        [prose(seed, 10 + 7 * seed) for seed in range(40)]
        + EDGE_CASE_TEXTS
        + [prose(99, 30_000)]
        + [prose(5, 45)] * 3
    )
    return [
        (
            doc_id,
            text,
            [None, "en", "de"][doc_id % 3],
            ["big", "big", "small", "big", None][doc_id % 5],
            None,
        )
        for doc_id, text in enumerate(texts)
    ]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with at most three partitions. Missing trailing columns are filled with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema)).coalesce(3)


def write_table(
    data_dir: Path, name: str, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> str:
    pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_vocabulary_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(get_vocabulary_path()))


def encode_text(text: str | None) -> list[int]:
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids
