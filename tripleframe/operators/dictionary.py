"""Dictionary-encode a graph as a term dictionary and a statements table of integer IDs.

A term's ID is its hash, so encoding statements needs no join and frequent terms cause no skew.
Hash collisions are detected while building the dictionary, and the colliding terms get negative
IDs.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tripleframe.functions.terms import blank_scope, is_blank, is_literal
from tripleframe.model import BLANK, IRI
from tripleframe.operators.joins import splittable_join
from tripleframe.storage import materialize_with_count, save_table

POSITIONS = ("graph", "subject", "predicate", "object")
TERM_FIELDS = ("kind", "term", "datatype", "lang", "scope")


class EncodedGraph(NamedTuple):
    dictionary: DataFrame
    statements: DataFrame

    def decoded(self) -> DataFrame:
        """Return the statements with each ID decoded to a term struct of ``TERM_FIELDS``."""
        decoded = self.statements
        for position in POSITIONS:
            join_key = f"{position}_id"
            terms = self.dictionary.select(
                col("term_id").alias(join_key), struct(*TERM_FIELDS).alias(position)
            )
            decoded = splittable_join(decoded, terms, [join_key], "left")
        return decoded.select(*POSITIONS)


def encode_graph(
    statements: DataFrame,
    output_path: str,
    mode: str = "errorifexists",
    hash_bits: int = 63,
) -> EncodedGraph:
    """Write the dictionary and encoded statements tables under ``output_path``.

    Lowering ``hash_bits`` gives smaller IDs but more hash collisions.
    """

    def hash_term(column: str) -> Column:
        return shiftrightunsigned(xxhash64(column), 64 - hash_bits)

    terms = statement_terms(statements)
    has_collision = count("*").over(Window.partitionBy("hash")) > 1
    fallback_id = -1 - monotonically_increasing_id()
    term_id = when(col("clashes"), fallback_id).otherwise(col("hash"))
    entries = (
        terms.select(explode(array(*POSITIONS)).alias("entry"))
        .filter("entry IS NOT NULL")
        .groupBy(*(col("entry")[name].alias(name) for name in TERM_FIELDS))
        .agg(count("*").alias("uses"))
        .withColumn("entry", struct(*TERM_FIELDS))
        .withColumn("hash", hash_term("entry"))
        .withColumn("clashes", has_collision)
        .select(*TERM_FIELDS, "uses", term_id.alias("term_id"))
    )
    dictionary = save_table(entries, f"{output_path}/dictionary", mode)

    ids = {name: when(col(name).isNotNull(), hash_term(name)) for name in POSITIONS}
    collisions, collision_count = materialize_with_count(
        dictionary.filter("term_id < 0")
    )
    for position in POSITIONS if collision_count else ():
        override_col = f"{position}_exception"
        lookup = collisions.select(struct(*TERM_FIELDS), "term_id").toDF(
            position, override_col
        )
        terms = splittable_join(terms, lookup, [position], "left")
        ids[position] = coalesce(override_col, ids[position])
    encoded = terms.select(
        *(ids[position].alias(f"{position}_id") for position in POSITIONS)
    )
    return EncodedGraph(
        dictionary, save_table(encoded, f"{output_path}/statements", mode)
    )


def statement_terms(statements: DataFrame) -> DataFrame:
    """Return the four terms of each statement as structs of ``TERM_FIELDS``."""
    null_string = lit(None).cast("string")

    def build_term(
        kind, column, datatype=null_string, lang=null_string, scope=null_string
    ) -> Column:
        values = (kind, col(column), datatype, lang, scope)
        return struct(*(value.alias(name) for value, name in zip(values, TERM_FIELDS)))

    graph_kind = when(is_blank("graph"), BLANK).otherwise(IRI)
    return statements.select(
        when(
            col("graph").isNotNull(),
            build_term(graph_kind, "graph", scope=blank_scope("graph")),
        ),
        build_term(col("subject_kind"), "subject", scope=blank_scope("subject")),
        build_term(lit(IRI), "predicate"),
        build_term(
            col("object_kind"),
            "object",
            when(is_literal(), col("object_datatype")),
            when(is_literal(), col("object_lang")),
            blank_scope("object"),
        ),
    ).toDF(*POSITIONS)
