"""Tests that listing a large directory tree is distributed across tasks."""

from pyspark.sql.functions import count

from tests.support import row_multiset, write_files
from tripleframe import access
from tripleframe.sources.listing import list_files


def test_pending_directories_are_deferred_once_task_reaches_entry_limit(
    spark, tmp_path
):
    names = [f"site{site}/{n}.nt" for site in range(3) for n in range(10)]
    input_dir = write_files(tmp_path, dict.fromkeys(names, ""))
    root_df = spark.range(1).selectExpr(f"'file:{input_dir}' AS file", "'' AS pattern")
    first_pass_df = access.walk(root_df, names_per_task=5)
    assert first_pass_df.select(count("size"), count("pattern")).first() == (10, 2)
    listing_df = list_files(spark, f"{input_dir}/*/*.nt", entries_per_task=5)
    assert row_multiset(listing_df) == row_multiset(
        (f"file:{input_dir}/{name}", 0) for name in names
    )
