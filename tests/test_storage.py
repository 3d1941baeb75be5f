"""Tests for checkpointing intermediate results to truncate lineage."""

from pathlib import Path

import pytest

from tests.support import settings, write_files
from tripleframe.operators.canonical import document_digests
from tripleframe.operators.chains import Chains
from tripleframe.operators.traversal import connected_components
from tripleframe.sources.listing import list_files
from tripleframe.storage import (
    materialize,
    materialize_with_count,
    materialize_with_cleanup,
    release,
    save_table,
)


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        materialized_df, count = materialize_with_count(spark.range(5).filter("id > 1"))
    assert count == materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    release(materialized_df)
    assert not list(tmp_path.rglob("*.parquet"))


def test_iterative_jobs_release_intermediate_checkpoints(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    edges_df = spark.range(40).selectExpr(
        "id * 7 % 41 AS start", "(id + 1) * 7 % 41 AS end"
    )
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert connected_components(edges_df).count() == 41
        with Chains(edges_df.toDF("node", "next")) as chains:
            ends_df = chains.ends()
    assert ends_df.count() == 40 and len(list(tmp_path.glob("*/step-*"))) == 2


def test_single_pass_file_listing_can_be_released(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    input_dir, checkpoint_dir = (
        write_files(tmp_path / "in", {"a.nt": "#"}),
        tmp_path / "steps",
    )
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(checkpoint_dir)}
    ):
        listing_df = list_files(spark, input_dir)
    assert listing_df.collect() == [(f"file:{input_dir}/a.nt", 1)]
    release(listing_df)
    assert not list(checkpoint_dir.rglob("*.parquet"))


def test_release_does_not_delete_saved_tables(spark, tmp_path):
    release(save_table(spark.range(5), f"{tmp_path}/table"))
    assert list(Path(tmp_path, "table").glob("*.parquet"))


@pytest.fixture
def stored_steps(spark, tmp_path):
    """Set a per-test checkpoint directory and yield a function that counts its checkpoints."""
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        yield lambda: len(list(tmp_path.glob("*/step-*")))


def test_nested_cleanup_keeps_only_input_and_result_checkpoints(spark, stored_steps):
    def duplicate_rows(df):
        return materialize(df).union(materialize(df))

    input_df = materialize(spark.range(3))
    result_df = materialize_with_cleanup(
        lambda: duplicate_rows(materialize_with_cleanup(duplicate_rows, input_df))
    )
    assert (input_df.count(), result_df.count(), stored_steps()) == (3, 12, 2)
    release(result_df)
    assert stored_steps() == 1


def test_failed_job_releases_checkpoints(spark, stored_steps):
    with pytest.raises(Exception, match="absent"):
        materialize_with_cleanup(lambda: materialize(spark.range(3)).select("absent"))
    assert stored_steps() == 0


def test_document_digests_releases_intermediate_checkpoints(spark, stored_steps):
    documents_df = spark.sql(
        "SELECT 1L AS file_id, 'a.ttl' AS path, '<s> <p> [], [] .' AS content"
    )
    assert document_digests(documents_df).first().statements == 2
    assert stored_steps() == 1
