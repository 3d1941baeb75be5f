"""Corpus jobs against their SQL. The documents and pages built here are made up for the tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import random_text
from tests.support import row_multiset, run_sql
from tripleframe.llm import jobs
from tripleframe.plans.tables import load_equivalent_sql


def assert_matches_equivalent_sql(spark, job_name: str, sf_dir: str) -> None:
    result_df = getattr(jobs, job_name)(spark, sf_dir)
    assert (result_df.columns, row_multiset(result_df)) == run_sql(
        sf_dir, load_equivalent_sql(job_name)
    )


@pytest.mark.parametrize(
    "name", ["near_duplicates", "warc_round_trip", "embedding_clusters"]
)
def test_job_matches_equivalent_sql(spark, data_dir, name):
    assert_matches_equivalent_sql(spark, name, data_dir)


def test_transitive_near_duplicates_and_short_texts_match_sql(spark, tmp_path):
    words = random_text(1, 160).split()
    overlapping_texts = [
        " ".join(words[start : start + 100]) for start in range(0, 60, 10)
    ]
    texts = [*overlapping_texts, None, "", " ", "One two", "one\tTWO", "É", "é"]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    assert_matches_equivalent_sql(spark, "near_duplicates", str(tmp_path))


def test_duplicate_payloads_around_revisit_size_threshold_match_sql(spark, tmp_path):
    html = ["é" * 500, "x" * 999, None, ""] * 3
    pages = pa.table(
        {"page_id": range(12), "url": ["http://a.example/"] * 12, "html": html}
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    assert_matches_equivalent_sql(spark, "warc_round_trip", str(tmp_path))
