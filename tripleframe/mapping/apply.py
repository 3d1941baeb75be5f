"""Apply a mapping to rows, producing RDF statements with term kinds and no deduplication.

All rules for a table share one scan, in which a generator expands each row into statements. Only a
parent triples map reference with a join condition requires a shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    explode_outer,
    lit,
    stack,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

from tripleframe.errors import InvalidMappingError, QueryError
from tripleframe.functions.literals import LexicalForm
from tripleframe.mapping.model import (
    FULL,
    INSIDE_OUT,
    LogicalTable,
    Mapping,
    Rule,
    TermMap,
)
from tripleframe.mapping.terms import TermBuilder
from tripleframe.model import IRI, LITERAL, TERM_COLUMNS
from tripleframe.operators.joins import (
    estimate_size_bytes,
    fits_single_partition,
    size_aware_join,
    repartition_for_compute,
)
from tripleframe.vocabulary import RR

_DEFAULT_GRAPH = RR + "defaultGraph"

# Up to this size, mapping a table in a single task is faster than repartitioning it.
_SMALL_TABLE_BYTES = 2**20


def map_rows(
    df: DataFrame, mapping: Mapping, natural_literals: bool = False
) -> DataFrame:
    """Apply a mapping without logical tables to every row of a batch or streaming DataFrame.

    ``natural_literals`` uses the lossless lexical forms and datatypes of the R2RML standard.
    """
    if mapping.mode != INSIDE_OUT:
        raise InvalidMappingError(
            "A mapping that names its tables is not valid for given rows"
        )
    return _same_row_statements(df, mapping.rules, natural_literals)


def map_tables(
    spark: SparkSession, mapping: Mapping, natural_literals: bool = False
) -> DataFrame:
    """Run a full mapping over the session's tables and views."""
    if mapping.mode != FULL:
        raise InvalidMappingError(
            "A mapping that names no tables is not valid without rows"
        )
    table_dfs = {table: read_logical_table(spark, table) for table in mapping.tables}
    rules_by_table: dict[LogicalTable, list[Rule]] = defaultdict(list)
    statement_dfs = []
    for rule in mapping.rules:
        if rule.join is None:
            rules_by_table[rule.table].append(rule)
        else:
            child_df = table_dfs[rule.table]
            parent_df = table_dfs[rule.join.table]
            statement_dfs.append(
                _joined_statements(child_df, parent_df, rule, natural_literals)
            )
    for table, rules in rules_by_table.items():
        statement_dfs.append(
            _same_row_statements(
                _repartition_for_parallelism(table_dfs[table]), rules, natural_literals
            )
        )
    return reduce(
        DataFrame.union,
        statement_dfs or [_empty_statements(table_dfs[mapping.tables[0]])],
    )


def read_logical_table(spark: SparkSession, table: LogicalTable) -> DataFrame:
    """Read a table or query. SQL text is wrapped in a subquery so it cannot run a command."""
    try:
        if table.is_query:
            return spark.sql(
                f"SELECT * FROM (\n{table.text.strip().removesuffix(';')}\n)"
            )
        return spark.table(table.text.replace('"', "`"))
    except AnalysisException as error:
        raise QueryError(f"R2RML query error: {error}") from error


def _repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table that may be read by one task, since its RDF output is much larger."""
    should_repartition = estimate_size_bytes(
        df
    ) > _SMALL_TABLE_BYTES and fits_single_partition(df)
    return repartition_for_compute(df) if should_repartition else df


def _same_row_statements(
    df: DataFrame, rules: Sequence[Rule], natural_literals: bool
) -> DataFrame:
    if not rules:
        return _empty_statements(df)
    builder = TermBuilder(df.schema, natural_literals)
    return _unpivot(df, rules, builder, builder)


def _joined_statements(
    child_df: DataFrame, parent_df: DataFrame, rule: Rule, natural_literals: bool
) -> DataFrame:
    """Join on the raw columns and build the terms afterwards to minimise shuffle size."""
    child_builder = TermBuilder(child_df.schema, natural_literals, prefix="child ")
    parent_builder = TermBuilder(parent_df.schema, natural_literals, prefix="parent ")
    join_keys = [f"key_{index}" for index in range(len(rule.join.keys))]
    child_keys, parent_keys = [], []
    for key, (child_name, parent_name) in zip(join_keys, rule.join.keys):
        key_type = _common_join_type(
            child_builder.data_type(child_name), parent_builder.data_type(parent_name)
        )
        child_keys.append(
            child_builder.source_column(child_name).cast(key_type).alias(key)
        )
        parent_keys.append(
            parent_builder.source_column(parent_name).cast(key_type).alias(key)
        )
    joined_df = size_aware_join(
        child_df.select(
            *child_keys,
            *child_builder.projection([rule.subject, rule.predicate, *rule.graphs]),
        ),
        parent_df.select(*parent_keys, *parent_builder.projection([rule.object])),
        join_keys,
    )
    return _unpivot(joined_df, [rule], child_builder, parent_builder)


def _common_join_type(left: DataType, right: DataType) -> DataType:
    def both_are(*classes: type) -> bool:
        return isinstance(left, classes) and isinstance(right, classes)

    if left == right:
        return left
    if both_are(IntegralType):
        return LongType()
    if both_are(IntegralType, DecimalType):
        return DecimalType(
            38, max(getattr(data_type, "scale", 0) for data_type in (left, right))
        )
    return DoubleType() if both_are(NumericType) else StringType()


def _unpivot(
    df: DataFrame,
    rules: Sequence[Rule],
    child_builder: TermBuilder,
    object_builder: TermBuilder,
) -> DataFrame:
    """Compute each distinct term once per row, then stack one output row per rule."""
    term_exprs: list[Column] = []

    @cache
    def register_term(builder: TermBuilder, term_map: TermMap) -> LexicalForm:
        text, datatype = builder.term(term_map)
        name = f"term_{len(term_exprs)}"
        term_exprs.append(text.alias(name))
        return LexicalForm(col(name), datatype)

    @cache
    def string_lit(text: str | None) -> Column:
        return lit(text).cast("string")

    has_multiple_graphs = any(len(rule.graphs) > 1 for rule in rules)
    stack_args: list[Column] = []
    for rule in rules:
        graphs = [
            register_term(child_builder, graph).text for graph in rule.graphs
        ] or [string_lit(None)]
        object_term = register_term(object_builder, rule.object)
        stack_args += [
            array(*graphs) if has_multiple_graphs else graphs[0],
            register_term(child_builder, rule.subject).text,
            register_term(child_builder, rule.predicate).text,
            object_term.text,
            string_lit(object_term.datatype),
            string_lit(rule.object.language if rule.object.kind == LITERAL else None),
            string_lit(IRI),
            string_lit(rule.subject.kind),
            string_lit(rule.object.kind),
        ]
    statements = (
        df.select(*term_exprs)
        .select(stack(lit(len(rules)), *stack_args).alias(*TERM_COLUMNS))
        .filter("subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL")
    )
    if has_multiple_graphs:
        distinct_graphs = array_except("graph", array(string_lit(None)))
        statements = statements.withColumn("graph", explode_outer(distinct_graphs))
    is_named_graph = col("graph") != _DEFAULT_GRAPH
    return statements.withColumns(
        {
            "graph": when(is_named_graph, col("graph")),
            "graph_kind": when(is_named_graph, IRI),
        }
    )


def _empty_statements(df: DataFrame) -> DataFrame:
    null_columns = (lit(None).cast("string").alias(name) for name in TERM_COLUMNS)
    return df.filter(lit(False)).select(*null_columns)
