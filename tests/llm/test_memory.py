"""What the corpus operators hold on an executor. The texts are made up for the tests."""

from unittest.mock import patch

import pyarrow as pa

from tests.support import row_multiset
from tripleframe.llm import exact_dedup
from tripleframe.llm.frames import add_columns_by_block

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def peak_buffered_bytes(session) -> int:
    def measure_buffer_size(texts: pa.Array) -> list[pa.Array]:
        return [pa.repeat(texts.get_total_buffer_size(), len(texts))]

    texts_df = session.range(0, 2000, 1, 1).selectExpr(
        "repeat('x', 10000) || id AS text"
    )
    sizes = row_multiset(
        add_columns_by_block(
            texts_df, "text", measure_buffer_size, "held long", keep_inputs=False
        )
    )
    assert sizes.total() == 2000
    return max(sizes)[0]


def test_arrow_batch_size_is_capped_unless_overridden(spark):
    session = spark.newSession()
    assert peak_buffered_bytes(session) < 5 * 2**20
    session.conf.set(MAX_BATCH_BYTES_KEY, str(2**26))
    assert peak_buffered_bytes(session) > 20_000_000


def test_duplicate_comparison_runs_in_callers_session(spark):
    documents_df = spark.range(4).selectExpr("id AS doc_id", "string(id % 2) AS text")
    with patch.object(
        exact_dedup, "read_bytes", wraps=exact_dedup.read_bytes
    ) as read_bytes_spy:
        deduplicated_df = exact_dedup.drop_exact_duplicates(documents_df)
    assert row_multiset(deduplicated_df) == row_multiset([(2, "0"), (3, "1")])
    session_ids = {
        call.args[0]._jdf.sparkSession().sessionUUID()
        for call in read_bytes_spy.call_args_list
    }
    assert session_ids == {spark._jsparkSession.sessionUUID()}
