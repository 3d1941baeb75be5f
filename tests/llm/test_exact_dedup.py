from collections import Counter, defaultdict

from pyspark.sql.functions import length, rtrim

from tests.llm.corpora import create_corpus_df, lower_ascii, edge_case_rows
from tests.support import row_multiset, hadoop_only_mount, run_sql
from tripleframe.llm import jobs
from tripleframe.llm.exact_dedup import ExactDeduplicator, find_exact_duplicates
from tripleframe.plans.tables import load_equivalent_sql


def assert_deduplicated(result_df, rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[lower_ascii(text)].append(doc_id)
    keep_ids = [
        max((i for i in ids if i is not None), default=None) for ids in groups.values()
    ]
    expected = [
        (i, keep_id, len(ids))
        for keep_id, ids in zip(keep_ids, groups.values())
        for i in ids
    ]
    actual = result_df.collect()
    assert row_multiset(
        (r.doc_id, r.keep_id, r.group_size) for r in actual
    ) == row_multiset(expected)
    assert Counter(row.doc_id for row in actual if row.kept) == Counter(keep_ids)


def test_deduplicates_edge_case_rows_and_hot_key(spark):
    texts = ["Same", "sAME", "same ", "É", "é"] + ["hot"] * 500
    rows = [(i, text, None) for i, text in enumerate(texts)] + edge_case_rows()
    assert_deduplicated(find_exact_duplicates(create_corpus_df(spark, rows)), rows)


def test_processes_multiple_micro_batches_on_hadoop_only_mount(
    spark, tmp_path, monkeypatch
):
    batch_ids = []
    original_record = ExactDeduplicator._record
    monkeypatch.setattr(
        ExactDeduplicator,
        "_record",
        lambda *args: batch_ids.append(args[2]) or original_record(*args),
    )
    rows = [(i, f"Text {i % 7}", None) for i in range(60)]
    with hadoop_only_mount(spark, str(tmp_path), scratch=tmp_path):
        assert_deduplicated(
            find_exact_duplicates(create_corpus_df(spark, rows).repartition(6), 3), rows
        )
    assert batch_ids == [0, 1, 2]


def test_digest_collision_at_large_row_offset_compares_full_text(spark, tmp_path):
    deduplicator = ExactDeduplicator(spark, str(tmp_path), rtrim)
    text_expr = "if(id = 39999, '32768 ', string(id)) AS text"
    deduplicator.append(
        spark.range(0, 40_000, 1, 1).selectExpr("id AS doc_id", text_expr)
    )
    deduplicator.catch_up(deduplicator.arrivals())
    assert deduplicator.verdicts().filter("kept").count() == 40_000


def test_state_survives_restart_and_byte_comparison_resolves_collisions(
    spark, tmp_path
):
    def create_deduplicator():
        return ExactDeduplicator(
            spark, str(tmp_path), lambda text: length(text).cast("string")
        )

    first_batch = [(1, "a", None), (9, "bb", None), (3, "ccc", None), (4, "dddd", None)]
    second_batch = [(5, "A", None), (6, "BB", None), (7, "not", None), (8, "CCC", None)]
    deduplicator = create_deduplicator()
    deduplicator.append(create_corpus_df(spark, first_batch))
    deduplicator.catch_up(deduplicator.arrivals())
    deduplicator.append(create_corpus_df(spark, second_batch))
    assert_deduplicated(deduplicator.verdicts(), first_batch)

    deduplicator = create_deduplicator()
    query = deduplicator.start(deduplicator.arrivals(), availableNow=True)
    query.awaitTermination()
    assert_deduplicated(deduplicator.verdicts(), first_batch + second_batch)
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 4 and "rocksdbPutCount" in state["customMetrics"]


def test_empty_input_returns_no_rows(spark):
    assert not find_exact_duplicates(create_corpus_df(spark, [])).collect()


def test_job_matches_equivalent_sql(spark, data_dir):
    result_df = jobs.exact_duplicates(spark, data_dir)
    assert (result_df.columns, row_multiset(result_df)) == run_sql(
        data_dir, load_equivalent_sql("exact_duplicates")
    )
