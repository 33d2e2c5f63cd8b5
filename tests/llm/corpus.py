"""Helpers for building small synthetic test corpora."""

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": "ka ki ku ma mi mu ta ti tu".split(),
    "bb": "sch ber ung ein ach ö ver".split(),
    "cc": "до ре ми фа ля си".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "fingerprint kept id group size row copies count salt length score digest name rows facts offset".split()


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows. Omitted trailing fields default to null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "aa", "s"),
    (3, " \t\r\n ", "aa", None),
    (4, "123 ?!", "bb", "s"),
    (5, generate_text("long", 120_000), "aa", "t"),
    (6, "x" * 20_000, None, "t"),
    (7, generate_text("twice", 40, "bb"), "bb", "s"),
    (7, generate_text("twice", 40, "bb"), "bb", "s"),
    (8, generate_text("one", 30), "aa", "s"),
    (8, generate_text("other", 30), "aa", "t"),
    (None, generate_text("nameless", 30), "aa", "s"),
    (
        -9,
        "a  b  c　 d \n\n e's <|endoftext|>  <|endoftext|>f \x00 \U0001f600 İ ",
        "aa",
        "é",
    ),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blank and very long texts, duplicate rows and IDs, and conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def load_reference_tokenizer(filename: str = "byte_bpe_50k.json") -> Tokenizer:
    """Load a tokenizer directly from its file."""
    return Tokenizer.from_file(tokenizer_path(filename))


def tokenizer_path(filename: str) -> str:
    """Return the path to a tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def compute_expected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return (ID, degree, smallest ID in its connected component) for each node, computed in pure Python."""
    degrees = dict.fromkeys(ids, 0)
    components = {node: {node} for node in ids}
    for left, right in edges:
        degrees[left] += 1
        degrees[right] += 1
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [(node, degrees[node], min(components[node])) for node in sorted(ids)]
