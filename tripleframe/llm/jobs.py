"""Predefined corpus jobs. Each applies one operator to a full table in a data directory.

Long outputs are reported as digests. Call the operators directly to get the texts and tokens.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    expr,
    length,
    lit,
    sha1,
    sha2,
    str_to_map,
    when,
)

from tripleframe.llm import bpe, piece_bpe
from tripleframe.llm.alignment import Tokenizer, align_tokens
from tripleframe.llm.clustering import cluster_vectors
from tripleframe.llm.de_bruijn import remove_repeated_windows
from tripleframe.llm.exact_dedup import find_exact_duplicates
from tripleframe.llm.host_rules import evaluate_host_rules
from tripleframe.llm.jaccard_join import find_near_duplicates
from tripleframe.llm.licences import scan_licences
from tripleframe.llm.link_counts import count_pairs, score_links
from tripleframe.llm.mixing import MixConfig, cyclic_weights, plan_mix
from tripleframe.llm.piece_model import PieceModel
from tripleframe.llm.quality_classifier import (
    fit_quality_model,
    is_held_out,
    score_quality,
)
from tripleframe.llm.sparse_suffixes import remove_repeated_passages
from tripleframe.llm.warc_captures import assemble_captures, build_page_records
from tripleframe.llm.warc_files import read_warc, write_warc
from tripleframe.plans.tables import read_table
from tripleframe.storage import materialize, materialize_with_cleanup, scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
TRAINING_MIX = MixConfig(cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def load_default_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the corpus tokenizer's vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def load_default_piece_model(folder: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; report its token count and the digests of both forms."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(texts, load_default_vocabulary(), packed=True).select(
        "doc_id",
        expr("length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and its source's failure rate."""
    evaluated_df = evaluate_host_rules(
        read_table(spark, data_dir, "documents"), host="source"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reason_cols = ["rules_failed", "host", "host_failure_rate", "host_rejected"]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", *reason_cols
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on 80% of the labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    scored_df = score_quality(documents, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and report each reassembled capture.

    A capture's page ID comes only from its metadata record, and a revisit's payload only from the
    response it refers to.
    """
    folder = scratch_folder(spark, "warc")
    write_warc(build_page_records(read_table(spark, data_dir, "pages")), folder)
    metadata = when(col("record_type") == "metadata", col("payload").cast("string"))
    records = read_warc(spark, folder).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        length("payload").cast("long").alias("bytes"),
        sha1("payload").alias("digest"),
        str_to_map(metadata, lit("\r\n"), lit(": "))["page-id"]
        .cast("long")
        .alias("page_id"),
    )
    return assemble_captures(records).selectExpr(
        "metadata[0].page_id AS page_id",
        "coalesce(original.response, response).bytes AS payload_bytes",
        "coalesce(original.response, response).digest AS payload_digest",
        "response.record_type AS record_type",
        "original.metadata[0].page_id AS refers_to",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence texts and notices in each document."""
    scanned_df = scan_licences(read_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "licence", "licence_matches")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that repeat in the corpus, using suffix sorting."""
    return _build_removal_report(
        remove_repeated_passages(read_table(spark, data_dir, "documents"), 50)
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows that repeat in the corpus, using a De Bruijn graph."""
    return _build_removal_report(
        remove_repeated_windows(read_table(spark, data_dir, "documents"), 35)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and keep the last in each group."""
    dedup_results = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), micro_batches=3
    )
    return dedup_results.withColumnRenamed("digest", "text_sha256")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens; score links by corpus frequency."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    byte_tokenizer = Tokenizer.byte_level(load_default_vocabulary())
    piece_tokenizer = Tokenizer.sentence_pieces(load_default_piece_model())
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    link_cols = ["pairs", "pair_links"]
    digest = (
        when(col("n_a") > 0, sha2("groups", 256)).otherwise("").alias("groups_sha256")
    )

    def align_and_score() -> DataFrame:
        aligned_df = align_tokens(
            texts, byte_tokenizer, piece_tokenizer, [*count_cols, *link_cols, "groups"]
        )
        materialized_df = materialize(
            aligned_df.select("doc_id", *count_cols, *link_cols, digest)
        )
        return score_links(materialized_df, materialize(count_pairs(materialized_df)))

    return materialize_with_cleanup(align_and_score).select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings into eight clusters; report assignments, inertia and centroid digests."""
    embeddings = read_table(spark, data_dir, "embeddings")
    assignments, clusters = cluster_vectors(
        embeddings, clusters=8, dimensions=64, rounds=10, seed=3
    )
    centroid = array_join(col("centroid").cast("array<string>"), ",")
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").cast("long").alias("cluster_inertia"),
        clusters.agg(F.sum("inertia").cast("long")).scalar().alias("inertia"),
        sha2(centroid, 256).alias("centroid_sha256"),
    )
    enriched_df = assignments.join(broadcast(cluster_stats), "cluster")
    return enriched_df.select(
        *assignments.columns, "cluster_inertia", "inertia", "centroid_sha256"
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece; report its token count and both digests."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return piece_bpe.round_trip(texts, load_default_piece_model(), as_text=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _build_removal_report(deduplicated_df: DataFrame) -> DataFrame:
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest, "spans")
