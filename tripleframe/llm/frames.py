"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract_all,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tripleframe.llm.words import block_slices
from tripleframe.operators.joins import splittable_join
from tripleframe.session import use_small_batches
from tripleframe.storage import materialize_with_metrics

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join key for per-document results. Never null; distinguishes texts that share a ``doc_id``.
KEY_COLUMNS = ("_id", "_tag")
KEY_SCHEMA = "_id long, _tag long"

_ROWS_PER_BATCH = 1024
# Roughly matches Spark's default 10 MB broadcast join threshold.
_MAX_BROADCAST_KEYS = 2**19


class PortableBroadcast:
    """Broadcast ``value`` with its class definitions, for executors that lack this package."""

    def __init__(self, spark: SparkSession, value: Any):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        return cloudpickle.loads(self._pickled.value)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def key_columns() -> list[Column]:
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(doc_id.isNull(), text_or_empty())
    return [coalesce(doc_id, lit(0)).alias("_id"), text_hash.alias("_tag")]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the key columns, ``doc_id`` and ``text``, replacing null text with an empty string."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return documents.select(*key_columns(), doc_id, text_or_empty().alias("text"))


def non_text_sort_key(struct_col: str) -> Column:
    """Build a tie-breaker for rows that share a key, from the row struct without its text content."""
    return to_json(
        col(struct_col).withField("text", col(f"{struct_col}.text").isNull())
    )


def select_kept_rows(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Deterministically select one row of ``documents`` for each key flagged as ``kept``.

    ``keep_flags`` must contain the key of every document, including duplicates. Only dropped or
    duplicated keys are joined back. Up to ``_MAX_BROADCAST_KEYS`` of them are broadcast, so no other
    text is shuffled; above that limit, the documents are shuffled.
    """
    key_stats = keep_flags.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("rows"), bool_or("kept").alias("kept")
    )
    affected_keys, (num_affected, num_duplicated) = materialize_with_metrics(
        key_stats.where("rows > 1 OR NOT kept").drop("rows"),
        count("*"),
        count_if("kept"),
    )
    if num_affected <= _MAX_BROADCAST_KEYS:
        affected_keys = broadcast(affected_keys)
    keyed_df = documents.select(*key_columns(), struct("*").alias("row"))
    kept_df = splittable_join(keyed_df, affected_keys, KEY_COLUMNS, "left_anti")
    if num_duplicated:
        row_number = F.row_number().over(
            Window.partitionBy(*KEY_COLUMNS).orderBy(non_text_sort_key("row"))
        )
        duplicates_df = splittable_join(
            keyed_df, affected_keys.where("kept"), KEY_COLUMNS, "left_semi"
        )
        kept_df = kept_df.union(
            duplicates_df.withColumn("place", row_number)
            .where("place = 1")
            .drop("place")
        )
    return kept_df.select("row.*")


def arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def block_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to blocks of a few megabytes at a time."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(values[block]) for block in block_slices(values)])

    use_small_batches(SparkSession.active())
    # Mark as nondeterministic, or Catalyst re-evaluates the UDF for every expression that uses it.
    return arrow_udf(apply, return_type).asNondeterministic()


def add_columns_by_block(
    df: DataFrame,
    input_cols: str | Sequence[str],
    func: Callable[..., list[pa.Array]],
    added_ddl: str,
    keep_inputs: bool = True,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``input_cols``, replacing any with the same name.

    Unlike ``block_udf``, this emits each block as soon as it is computed, which suits large results.
    """
    added_schema = StructType.fromDDL(added_ddl)
    column_names = (df := df.drop(*added_schema.names)).columns
    input_indices = [
        column_names.index(name)
        for name in ([input_cols] if isinstance(input_cols, str) else input_cols)
    ]
    passthrough_indices = [
        i for i in range(len(column_names)) if keep_inputs or i not in input_indices
    ]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in map(batch.__getitem__, block_slices(batch[input_indices[0]])):
                passthrough = block.select(passthrough_indices)
                results = func(*block.select(input_indices).columns)
                columns = [*passthrough.columns, *results]
                yield pa.record_batch(
                    columns, [*passthrough.schema.names, *added_schema.names]
                )

    use_small_batches(df.sparkSession)
    aliased_df = alias_by_position(df)
    schema = StructType(
        [*(aliased_df.schema[i] for i in passthrough_indices), *added_schema]
    )
    return aliased_df.mapInArrow(process_batches, schema).toDF(
        *(column_names[i] for i in passthrough_indices), *added_schema.names
    )


def alias_by_position(df: DataFrame, *exclude: str) -> DataFrame:
    """Rename all columns except ``exclude`` by position, to avoid name collisions and quoting."""
    return df.toDF(
        *(name if name in exclude else f"_{n}" for n, name in enumerate(df.columns))
    )


def transform_partitions(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` in order, using Arrow for serialization."""
    arrow_schema = pa.schema(arrow_type(schema))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                columns = batch.slice(start, _ROWS_PER_BATCH).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(transform(iter_rows(batches)), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*results)), schema=arrow_schema)

    use_small_batches(df.sparkSession)
    return df.mapInArrow(process_batches, schema)
