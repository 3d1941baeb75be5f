"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources by weight. Each source is capped at ``max_epochs``, and any
excess is redistributed to the others. A source contributes every document once per full epoch, plus
a seeded sample for the fractional epoch: the documents before a cutoff in its seeded random order.
Documents are joined only with one cutoff row per source. Only built-in Spark expressions are used.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tripleframe.llm.frames import (
    non_text_sort_key,
    key_columns,
    text_or_empty,
    split_words,
)
from tripleframe.operators.joins import splittable_join
from tripleframe.operators.ordering import add_row_number
from tripleframe.storage import materialize, materialize_with_cleanup

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

# Each source's random order is split into 2 ** 12 buckets, so no task processes a whole source.
_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. ``budget`` is the size of the mix as a multiple of the corpus size."""

    weighting: Weighting
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("The budget and the number of epochs cannot be negative")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weight sources by name. The ``None`` key applies to documents with a null source."""
    map_args = [
        lit(part) for item in weights.items() if item[0] is not None for part in item
    ]
    named_weight = create_map(*map_args).cast("map<string, double>")[col("source")]
    null_source_weight = when(col("source").isNull(), lit(weights.get(None)))
    return lambda sources: sources.withColumn(
        "weight", coalesce(null_source_weight, named_weight, lit(default))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        single_group = sources.withColumn("corpus", lit(0))
        ranked = add_row_number(
            single_group, "corpus", [asc_nulls_last("source")], "rank"
        )
        weight = lit(list(map(float, weights)))[(col("rank") - 1) % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document with its number of ``copies`` and total words ``taken``.

    Each row also has the document's ``doc_id``, ``source`` and ``size`` in words, and its source's
    ``source_size`` and ``target``. The words taken from a source differ from its target by at most
    half a document.

    Documents with a null source are grouped as one source. Null or empty texts have size 0.
    Duplicate rows count as separate documents, so they may get different numbers of copies. A null
    ``doc_id`` is preserved, and other columns are ignored. The result depends on the seed but not
    on partitioning. Texts are never truncated, and empty input returns no rows.
    """

    def build_plan() -> DataFrame:
        sized = materialize(_select_document_sizes(documents, config.seed))
        rows = sized.select(
            "source_key", "turn", struct("doc_id", "size", "source").alias("row")
        )
        taken_expr = "copies * row.size AS taken"
        return _with_copies(
            rows, materialize(_compute_cutoffs(sized, config))
        ).selectExpr(
            "row.doc_id",
            "row.size",
            "source_size",
            "target",
            taken_expr,
            "copies",
            "row.source",
        )

    return materialize_with_cleanup(build_plan)


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``documents``, unchanged, as many times as ``plan_mix`` specifies.

    Text is not shuffled, provided Spark can broadcast the table of one cutoff row per source.
    """
    sized = _select_document_sizes(documents, config.seed)
    cutoffs = materialize_with_cleanup(
        lambda: _compute_cutoffs(materialize(sized), config)
    )
    rows = documents.select(
        _source_join_key(), _sampling_key(config.seed), struct("*").alias("row")
    )
    explode_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        _with_copies(rows, cutoffs, non_text_sort_key("row"))
        .select("row", explode_copies)
        .select("row.*")
    )


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, given its ``source_size`` and ``weight``.

    Each iteration caps the sources that exceed their capacity at the current words per unit of
    weight, and redistributes the remaining budget among the others. Any budget above the total
    capacity is left unused. Sources with a null or non-positive weight get a target of zero.
    """
    weight = greatest(col("weight").cast("decimal(28, 12)"), lit(0))
    capacity = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > capacity
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight)).cast("double"),
        ).first()
        next_words_per_weight = (
            (budget * total_size - max_epochs * capped_size) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _select_document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    size = F.size(split_words(text_or_empty())).cast("long").alias("size")
    return documents.select(
        "doc_id",
        col("source").cast("string"),
        _source_join_key(),
        _sampling_key(seed),
        size,
    )


def _compute_cutoffs(sized: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and the sampling key ``cut`` ending its partial epoch.

    ``tied`` is the number of duplicate rows at the cutoff. ``extra`` is how many of them get an
    additional copy: those whose midpoint falls within the partial epoch.
    """
    bucket_keys = ["source_key", "stretch"]
    word_count = F.sum("size").alias("words")
    sized = sized.withColumn("stretch", shiftright("turn.draw", 64 - _BUCKET_BITS))
    buckets = materialize(sized.groupBy("source", *bucket_keys).agg(word_count))
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = (
        allocate_targets(
            materialize(config.weighting(sources)), config.budget, config.max_epochs
        )
        .select(_source_join_key(), "source_size", "target")
        .withColumn("epochs", zeroifnull(floor(try_divide("target", "source_size"))))
    )

    def filter_cutoff_rows(rows: DataFrame, remaining_words: Column) -> DataFrame:
        return rows.withColumn("room", remaining_words).filter(
            "0 <= room AND room < words"
        )

    partial_epoch_words = col("target") - col("epochs") * col("source_size")
    cutoff_buckets = filter_cutoff_rows(
        buckets.join(targets, "source_key"),
        partial_epoch_words - _preceding_word_count("stretch"),
    )
    tie_groups = (
        splittable_join(
            sized, materialize(cutoff_buckets.select(*bucket_keys, "room")), bucket_keys
        )
        .groupBy("source_key", "room", "turn", "size")
        .agg(word_count, count("*").alias("tied"))
    )
    cutoffs = filter_cutoff_rows(
        tie_groups, col("room") - _preceding_word_count("turn")
    ).selectExpr(
        "source_key", "turn AS cut", "tied", "ceil(room / size - 0.5) AS extra"
    )
    return targets.join(cutoffs, "source_key", "left")


def _with_copies(
    rows: DataFrame, cutoffs: DataFrame, *tie_breakers: Column
) -> DataFrame:
    """Join each ``row`` with its source's materialized cutoff and add its number of ``copies``."""
    joined = splittable_join(rows, cutoffs, ["source_key"])
    splits_ties = "0 < extra AND extra < tied"

    def copies_column(has_extra: str) -> Column:
        return expr(f"epochs + if({has_extra}, 1, 0) AS copies")

    with_copies = joined.select(
        "*", copies_column("turn < cut OR turn = cut AND extra = tied")
    )
    if cutoffs.filter(splits_ties).isEmpty():
        return with_copies
    # The cutoff splits a group of duplicates. Materialize them with unique ids to break the tie.
    needs_tie_break = expr(f"(turn = cut AND {splits_ties}) IS TRUE")
    tied_rows = joined.filter(needs_tie_break).withColumn(
        "serial", monotonically_increasing_id()
    )
    ranked = add_row_number(
        materialize(tied_rows), "source_key", [*tie_breakers, "serial"], "place"
    )
    return with_copies.filter(~needs_tie_break).union(
        ranked.select(*joined.columns, copies_column("place <= extra"))
    )


def _sampling_key(seed: int) -> Column:
    """Return a document's sort key in the seeded random order. Only duplicate rows share a key."""
    seeded_hash = xxhash64(lit(seed), *key_columns()).alias("draw")
    return struct(seeded_hash, *key_columns()).alias("turn")


def _source_join_key() -> Column:
    """Return a null-safe join key for the source."""
    return array(col("source").cast("string")).alias("source_key")


def _preceding_word_count(order_by: str) -> Column:
    return F.sum("words").over(
        Window.partitionBy("source_key").orderBy(order_by)
    ) - col("words")
