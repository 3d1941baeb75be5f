"""Tables, namespaces and bundled files used by the built-in jobs."""

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripleframe.sources.lines import line_statements

KG = "http://kg.example/"
EX = "http://kg.example/ns#"

STAFF_TABLES = ("employees", "departments", "projects", "assignments")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_dump_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``dump_lines`` leniently into statements, with each line's path as ``source``."""
    statements = line_statements(
        read_table(spark, data_dir, "dump_lines"), strict_parsing=False
    )
    return statements.withColumnRenamed("path", "source")


def register_views(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register each table as a temporary view of the same name, for mappings and SQL queries."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def bundled_mapping_path(module_file: str, name: str) -> str:
    """Return the path of the named mapping file in the same directory as ``module_file``."""
    return f"file:{Path(module_file).resolve().with_name(f'{name}.ttl')}"


def load_equivalent_sql(name: str, folder: Path = Path(__file__).parents[1]) -> str:
    """Load the DuckDB query ``name.sql`` under ``folder``, inlining bundled ``@{other}`` queries."""
    (path,) = folder.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"@\{(\w+)\}", lambda match: f"(\n{load_equivalent_sql(match[1])})", sql
    )
