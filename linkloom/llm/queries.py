"""Predefined reports over a data directory with ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2, size

from linkloom.llm.chunk_dedup import remove_duplicate_chunks
from linkloom.llm.decontamination import find_leaks, summarize_leaks
from linkloom.llm.jaccard_join import find_near_duplicate_groups
from linkloom.llm.language import fit_language_model, identify_languages
from linkloom.llm.licenses import scan_licenses
from linkloom.llm.packing import split_into_pieces, pack_pieces
from linkloom.llm.quality import COUNT_COLUMNS, QualityRules, evaluate_repetition
from linkloom.llm.sampling import assign_fold
from linkloom.llm.suffix_dedup import remove_duplicate_substrings
from linkloom.llm.token_store import TokenStore, write_token_store
from linkloom.llm.tokens import Vocabulary
from linkloom.llm.toxicity import fit_toxicity_model, score_toxicity
from linkloom.runtime.workspace import Workspace, new_shared_path
from linkloom.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50+ bytes; report removal counts and each remaining text's hash."""
    return remove_duplicate_substrings(
        _read_texts(spark, data_dir), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
    )


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks found in earlier documents; report removal counts and the remaining text."""
    n_spans = size("removed").cast("long").alias("n_spans")
    deduped_df = remove_duplicate_chunks(_read_texts(spark, data_dir))
    return deduped_df.select("doc_id", "n_bytes", "n_removed", n_spans, "text")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the default rules."""
    metrics_df = evaluate_repetition(_read_texts(spark, data_dir))
    return metrics_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", *QualityRules().share_limits()
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store to the shared directory and audit every document through its index."""
    store_dir = new_shared_path(spark, "tokens")
    vocabulary = Vocabulary.load(spark, VOCABULARY_FILE, 2)
    with Workspace(spark) as workspace:
        written_store = write_token_store(
            _read_texts(spark, data_dir), vocabulary, store_dir, workspace
        )
    store = TokenStore.open(written_store.folder)
    tokens_df = store.fetch(store.keys(spark))
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    held_out = assign_fold(5).eqNullSafe(0)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions_df = identify_languages(_read_texts(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = assign_fold(3).eqNullSafe(1)
    train_labels_df = read_table(spark, data_dir, "labels").filter(~held_out)
    with Workspace(spark) as workspace:
        model = fit_toxicity_model(docs, train_labels_df, workspace)
    scored_df = score_toxicity(docs, model, threshold=0.7)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license notices in each document and the most restrictive one."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by at least 85% Jaccard similarity over 4-word shingles."""
    with Workspace(spark) as workspace:
        groups_df = find_near_duplicate_groups(
            _read_texts(spark, data_dir), workspace, n_words=4, percent=85
        )
        return workspace.keep(groups_df)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document matches benchmark items, how many, and how closely."""
    docs = _read_texts(spark, data_dir)
    with Workspace(spark) as workspace:
        leaks_df = workspace.keep(
            find_leaks(docs, read_table(spark, data_dir, "benchmark"), workspace)
        )
    return summarize_leaks(docs, leaks_df)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences; report each piece's position and checksum."""
    pieces_df = split_into_pieces(
        _read_texts(spark, data_dir), Vocabulary.load(spark, VOCABULARY_FILE, 0)
    )
    checksums_df = pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    with Workspace(spark) as workspace:
        return workspace.keep(pack_pieces(checksums_df, workspace))
