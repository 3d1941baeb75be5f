import os
import subprocess
import sys
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    load_reference_tokenizer,
    create_corpus_df,
    edge_case_rows,
    random_text,
)
from tests.support import read_table_rows
from tripleframe.storage import materialize

CLEAN_ROWS = [(i, random_text(i, 80), f"s{i % 4}") for i in range(100)]
SPAM_ROWS = [(100 + i, "BUY!!! $$$ " * (9 + i), "s0") for i in range(40)]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[1][1], "s2"),
    (201, CLEAN_ROWS[2][1] + " more", "s3"),
]


def write_labels(spark, data_dir, rows):
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def test_output_of_each_stage_with_edge_case_rows(spark, tmp_path):
    write_labels(
        spark,
        tmp_path,
        [(row[0], int(row in CLEAN_ROWS)) for row in CLEAN_ROWS + SPAM_ROWS],
    )
    stage_dfs = [
        create_corpus_df(
            spark, CLEAN_ROWS + SPAM_ROWS + DUPLICATE_ROWS + edge_case_rows()
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    id_counts = (
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in stage_dfs[1:]
    )
    filtered, exact_deduped, near_deduped, mixed, encoded = id_counts
    assert filtered.keys() & range(300) == {*range(100), 200, 201}
    assert (filtered - exact_deduped).keys() & range(300) == {1}
    assert (filtered[9004], exact_deduped[9004]) == (3, 2)
    assert exact_deduped - near_deduped == {201: 1}
    assert (
        mixed.keys() <= near_deduped.keys() and max(mixed[i] for i in range(100)) == 2
    )
    assert encoded == mixed and all(row.round_trips for row in stage_dfs[-1].collect())


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    create_corpus_df(spark, [], clashing=False).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "source",
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    assert result_df.isEmpty()


def test_runs_on_real_corpus_without_package_installed_on_workers(data_root, tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    env["PYSPARK_SUBMIT_ARGS"] = "--conf spark.sql.shuffle.partitions=4 pyspark-shell"
    command = [
        sys.executable,
        corpus_pipeline.__file__,
        data_root / "sf0.001",
        "tokens",
    ]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=900)
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(data_root / "sf0.001", "documents")
    }
    rows = pq.read_table(tmp_path / "tokens").to_pylist()
    tokenizer = load_reference_tokenizer()
    output_ids = {row["doc_id"] for row in rows}
    assert (
        len(texts) / 2
        < len(output_ids)
        == len({texts[doc_id] for doc_id in output_ids})
        < len(rows)
    )
    assert all(
        row["token_ids"] == tokenizer.encode(texts[row["doc_id"]]).ids for row in rows
    )
