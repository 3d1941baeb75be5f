"""Operators with side effects or state must produce the same results when tasks are retried."""

from pyspark import TaskContext

from tests.llm.corpora import create_corpus_df, random_text
from tests.support import row_multiset
from tripleframe.llm.exact_dedup import find_exact_duplicates
from tripleframe.llm.warc_captures import build_page_records
from tripleframe.llm.warc_files import read_warc, write_warc


def inject_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def create_documents_df(spark):
    return create_corpus_df(
        spark, [(i, random_text(i // 2, 9), None) for i in range(40)], clashing=False
    )


def test_warc_records_are_written_exactly_once_on_retry(spark, tmp_path):
    records_df = build_page_records(
        create_documents_df(spark).toDF("page_id", "html", "url")
    )
    assert write_warc(inject_task_failures(records_df), f"{tmp_path}/crawl") == 120
    written_df = read_warc(spark, f"{tmp_path}/crawl")
    assert row_multiset(written_df.select("record_id")) == row_multiset(
        records_df.select("record_id")
    )


def test_duplicates_are_counted_exactly_once_on_retry(spark):
    result_df = find_exact_duplicates(
        inject_task_failures(create_documents_df(spark))
    ).drop("digest")
    assert row_multiset(result_df) == row_multiset(
        (i, i | 1, 2, i % 2 == 1) for i in range(40)
    )
