"""Turn raw documents into a tokenized training mix.

Each stage reads the output of the previous stage and is materialized as Parquet in the shared
checkpoint directory before the next one starts. All but the last preserve the input schema.

In every stage, texts are never truncated, null text is treated as empty, other columns pass through
unchanged regardless of their names, and empty input yields empty output. Only the last stage drops
columns: ``text``, ``decoded``, and any input columns whose names collide with its output columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tripleframe.llm import bpe
from tripleframe.llm.exact_dedup import drop_exact_duplicates
from tripleframe.llm.frames import text_or_empty
from tripleframe.llm.jaccard_join import drop_near_duplicates
from tripleframe.llm.jobs import TRAINING_MIX, load_default_vocabulary
from tripleframe.llm.mixing import mix_sources
from tripleframe.llm.quality_classifier import drop_low_quality, fit_quality_model
from tripleframe.plans.tables import read_table
from tripleframe.session import build_session
from tripleframe.storage import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep all rows.

    Null text is scored as empty, duplicate rows get the same result, and the threshold is inclusive.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including null and empty, keeping one row with the max ``doc_id``."""
    return drop_exact_duplicates(docs)


def deduplicate_fuzzy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the min ``doc_id`` per near-duplicate cluster, and all rows with no words."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so that every source, including null, reaches its target weight.

    Duplicate rows count as separate documents, and null text has a word count of zero.
    """
    return mix_sources(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token IDs and flag whether they decode to the original text.

    Null text is treated as empty. Duplicate rows are preserved and get identical tokens.
    """
    decoded_df = bpe.round_trip(docs, load_default_vocabulary())
    validation_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": col("decoded") == text_or_empty(),
    }
    return decoded_df.withColumns(validation_columns).drop("text", "decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exact),
    ("ngram_jaccard_join", deduplicate_fuzzy),
    ("mix_sources", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_df)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized mix")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
