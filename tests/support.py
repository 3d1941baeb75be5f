"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager, nullcontext
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tripleframe.access import mount
from tripleframe.model import EXTENDED_COLUMNS, string_schema
from tripleframe.vocabulary import OWL, RDF, RDFS, XSD

EX = "http://example.org/"
STORE_SCHEMA = f"{string_schema(*EXTENDED_COLUMNS)}, loaded_at timestamp_ntz"
MAPPING_PREFIXES = f"@prefix rr: <http://www.w3.org/ns/r2rml#> . @prefix : <{EX}> . @prefix xsd: <{XSD}> .\n"

_NAMESPACES = {"rdf": RDF, "rdfs": RDFS, "owl": OWL, "xsd": XSD}


def iri(name: str) -> str:
    """Expand a prefixed name such as ``rdf:type``. Unprefixed names use the example namespace."""
    prefix, colon, local_name = name.partition(":")
    if not colon:
        return EX + name
    return _NAMESPACES[prefix] + local_name if prefix in _NAMESPACES else name


def term(text: str | None) -> tuple[str | None, str | None]:
    """Parse ``_:label``, ``"literal`` (opening quote only) or an IRI into a (text, kind) pair."""
    if text is None:
        return None, None
    if text.startswith("_:"):
        return text[2:], "bnode"
    return (text[1:], "literal") if text.startswith('"') else (iri(text), "iri")


def quad(s, p, o, graph=None, datatype=None, lang=None, source="a.nq", day=1) -> tuple:
    """Build a statement store row matching ``STORE_SCHEMA``."""
    (g, g_kind), (s, s_kind), (o, o_kind) = term(graph), term(s), term(o)
    terms = (g, s, iri(p), o, datatype and iri(datatype), lang, g_kind, s_kind, o_kind)
    return (*terms, source, datetime(2025, 1, day))


def store(spark, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), STORE_SCHEMA)


def create_axioms_df(spark, *triples: str) -> DataFrame:
    rows = [tuple(map(iri, triple.split())) for triple in triples]
    return spark.createDataFrame(
        rows, "subject string, predicate string, object string"
    )


def create_edges_df(spark, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), "start string, end string")


def row_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> tuple[list[str], Counter]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], row_multiset(
            result.fetchall()
        )


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def hadoop_only_mount(spark, folder: str, scratch: Path | None = None):
    """Yield a URI for ``folder`` that only Hadoop can open.

    If ``scratch`` is given, intermediate results are stored there through the same mount.
    """
    root = mount(
        spark, f"test-{uuid.uuid4().hex}", data=folder, scratch=str(scratch or folder)
    )
    shared_root_patch = patch(
        "tripleframe.storage._shared_root", return_value=f"{root}/scratch"
    )
    with shared_root_patch if scratch else nullcontext():
        yield f"{root}/data"


@contextmanager
def track_spark_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(job_group, "watched by a test")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def shuffle_write_metrics(spark, job_ids: list[int]) -> tuple[int, int]:
    """Return the total shuffle records and bytes written by the given jobs."""
    tracker = spark.sparkContext.statusTracker()
    status_store = spark._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store early, so some may be missing.
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )


def _to_hashable(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return tuple(value) if isinstance(value, list) else value
