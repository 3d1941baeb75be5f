"""Helpers for building small synthetic test corpora."""

import os
import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tripleframe.llm import jobs

SCHEMA = "doc_id long, text string, source string"

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """
    _id _tag _key_hash row place words size start end digest content locator profile pack score
    predicted statistics token_ids decoded licence copies kept host first n_words payload uri
    groups pairs rare serial n_best point id cluster _0 _1 meta.url back`tick
""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_text(seed: int, length: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n\v\f", "a"),
        (None, random_text(9007, 70), "b"),
        (None, None, None),
        (9004, random_text(9004, 60), "b"),
        (9004, random_text(9004, 60), "b"),
        (9004, random_text(9005, 65), "b"),
        (-(2**63), "Ünï cödé 𝔘 \x00 \x1c\x85 İ x " + "y" * 100, "é"),
        (2**63 - 1, random_text(9006, 60_000), "a"),
    ]


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


def piece_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE)


def create_corpus_df(
    spark, rows, clashing: bool = True, schema: str = SCHEMA
) -> DataFrame:
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if clashing}
    )
