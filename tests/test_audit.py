"""Mapping checks. The faulty mappings here are made up for the tests."""

import tracemalloc

import pyarrow as pa
import pytest

from tests.support import MAPPING_PREFIXES, write_files
from tripleframe import register_functions
from tripleframe.mapping.model import FULL, INSIDE_OUT
from tripleframe.mapping.reader import detect_mode

TABLE = 'rr:logicalTable [ rr:tableName "t" ];'
SUBJECT = "rr:subject :s;"
JOIN = 'rr:joinCondition [ rr:child "a"; rr:parent "b" ]'


def predicate_object_map(
    object_map: str, predicate_clause: str = "rr:predicate :p"
) -> str:
    return (
        f"rr:predicateObjectMap [ {predicate_clause}; rr:objectMap [ {object_map} ] ]"
    )


OTHER_TRIPLES_MAP = f'<#O> rr:logicalTable [ rr:sqlQuery "t" ]; {SUBJECT}.'
COLUMN = 'rr:column "c"'

# Each case pairs a mapping with its expected mode or the validation rule it violates.
CASES = [
    (f"<#M> {TABLE} {SUBJECT} {SUBJECT}.", FULL),
    (
        f"<#M> {TABLE} {SUBJECT} {predicate_object_map('rr:parentTriplesMap <#M>')}.",
        FULL,
    ),
    (
        f"<#M> {TABLE} {SUBJECT} {predicate_object_map(f'rr:parentTriplesMap <#O>; {JOIN}')}. {OTHER_TRIPLES_MAP}",
        FULL,
    ),
    (f'[] {SUBJECT} :note "rr:logicalTable". # {TABLE}', INSIDE_OUT),
    (f"<#M> {SUBJECT}. <#Unused> rr:objectMap [].", INSIDE_OUT),
    (
        "PREFIX m: <http://www.w3.org/ns/r2rml#> [] m:subjectMap _:s. _:s m:column 'c'.",
        INSIDE_OUT,
    ),
    (
        f"<#M> {SUBJECT} rr:predicateObjectMap [ rr:predicate :p; rr:objectMap _:o ],"
        f" [ rr:predicate :q; rr:objectMap _:o ]. _:o {COLUMN}.",
        INSIDE_OUT,
    ),
    ("", "no_triples_map"),
    (f'<#M> {SUBJECT} :note "open.', "broken_turtle"),
    (f"@prefix rr: <x:other#>. <#M> {SUBJECT}.", "no_triples_map"),
    (f"<#M> {TABLE}.", "not_one_subject_map"),
    (f"<#M> {SUBJECT} rr:subjectMap [ {COLUMN} ].", "not_one_subject_map"),
    (f"<#M> {TABLE} {TABLE} {SUBJECT}.", "several_logical_tables"),
    (f"<#M> rr:logicalTable []; {SUBJECT}.", "no_table_or_query"),
    (
        f"<#M> rr:logicalTable [ rr:tableName 1, 2 ]; {SUBJECT}.",
        "several_tables_or_queries",
    ),
    (f"<#M> {SUBJECT}. {OTHER_TRIPLES_MAP}", "no_logical_table"),
    (
        f"<#M> {SUBJECT} {predicate_object_map('rr:parentTriplesMap <#M>')}.",
        "no_logical_table",
    ),
    (f"<#M> {SUBJECT} rr:predicateObjectMap [ rr:object 1 ].", "no_predicate"),
    (f"<#M> {SUBJECT} rr:predicateObjectMap [ rr:predicate :p ].", "no_object"),
    (f"<#M> {SUBJECT} {predicate_object_map('')}.", "not_one_term_source"),
    (
        f"<#M> {SUBJECT} {predicate_object_map(f'{COLUMN}; rr:constant 1')}.",
        "not_one_term_source",
    ),
    (
        f"<#M> {SUBJECT} {predicate_object_map(f'{COLUMN}; rr:language 1; rr:datatype :t')}.",
        "language_and_datatype",
    ),
    (f"<#M> rr:subjectMap [ {COLUMN}; rr:termType rr:Literal ].", "literal_subject"),
    (
        f"<#M> rr:subjectMap [ {COLUMN}; rr:graphMap [ {COLUMN}; rr:termType rr:BlankNode ] ].",
        "predicate_or_graph_not_iri",
    ),
    (
        f"<#M> {TABLE} {SUBJECT} {predicate_object_map(f'rr:parentTriplesMap <#X>; {JOIN}')}.",
        "unknown_parent",
    ),
    (
        f"<#M> {TABLE} {SUBJECT} {predicate_object_map('rr:parentTriplesMap <#O>')}. {OTHER_TRIPLES_MAP}",
        "no_join_condition",
    ),
]


def create_registry_df(spark, rows):
    return spark.createDataFrame(rows, "mapping_id long, path string, content string")


@pytest.mark.parametrize(("text", "verdict"), CASES)
def test_detect_mode_returns_mode_only_for_valid_mappings(text, verdict):
    assert detect_mode(MAPPING_PREFIXES + text) == (
        verdict if verdict in (FULL, INSIDE_OUT) else None
    )


def test_sql_functions_accept_path_column(spark, tmp_path):
    files = {f"m {n}.ttl": MAPPING_PREFIXES + text for n, (text, _) in enumerate(CASES)}
    folder = write_files(tmp_path, files | {"binary.ttl": b"\xff\xfe"})
    expected = {
        f"{scheme}{folder}/{name}": (verdict == FULL, verdict == INSIDE_OUT)
        for name, (_, verdict) in zip(files, CASES)
        for scheme in ("", "file://")
    }
    unreadable_paths = (
        f"{folder}/binary.ttl",
        f"{folder}/absent.ttl",
        folder,
        "",
        "nowhere://x",
    )
    expected |= dict.fromkeys(unreadable_paths, (False, False)) | {None: (None, None)}
    register_functions(spark)
    paths_df = spark.createDataFrame([(path,) for path in expected], "path string")
    result_df = paths_df.selectExpr(
        "path", "is_valid_r2rml(path)", "can_call_inside_out(path)"
    )
    assert {
        path: (valid, inside_out) for path, valid, inside_out in result_df.collect()
    } == expected


def test_storage_error_raises_instead_of_reporting_invalid_mapping(spark):
    register_functions(spark)
    with pytest.raises(Exception, match="IOException"):
        spark.sql("SELECT is_valid_r2rml('viewfs://unmounted/m.ttl')").collect()
