"""Build packed training sequences from raw documents using the ``linkloom.llm`` operators.

Each stage takes the session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns. Empty input produces empty output.

When run as a script, it takes a data directory and an output path for the Parquet sequence table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from linkloom.llm.batches import quoted
from linkloom.llm.chunk_dedup import remove_duplicate_chunks
from linkloom.llm.decontamination import drop_contaminated, find_leaks
from linkloom.llm.jaccard_join import keep_one_per_group, find_near_duplicate_groups
from linkloom.llm.language import fit_language_model, filter_by_language
from linkloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from linkloom.llm.queries import VOCABULARY_FILE, read_table
from linkloom.llm.tokens import Vocabulary
from linkloom.runtime.session import build_session
from linkloom.runtime.workspace import Workspace, new_shared_path
from linkloom.sources.tables import write_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on ``lang`` and keep documents written mostly in one language.

    Null texts and texts with no letters are dropped. A null ``lang`` does not exclude a document,
    but if every ``lang`` is null, no language can be identified and the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each group of documents sharing 80% of their 5-word shingles.

    Duplicate rows are reduced to one. Rows with a null ``doc_id`` or no words are always kept.
    """
    with Workspace(spark) as workspace:
        groups = workspace.keep(find_near_duplicate_groups(docs, workspace))
    return keep_one_per_group(docs, groups)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur under a lower ``doc_id``, and update ``n_chars`` to match.

    Documents whose entire text is removed are dropped. Documents with no duplicate passages,
    including those with null or empty text, are returned unchanged.
    """
    deduplicated = remove_duplicate_chunks(
        docs.select("doc_id", "text", struct("*").alias("before"))
    )
    is_unchanged = col("n_removed") == 0
    columns = {name: col(f"before.{quoted(name)}") for name in docs.columns}
    for name, value in ("text", col("text")), ("n_chars", length("text")):
        if name in columns:
            updated = value.cast(docs.schema[name].dataType)
            columns[name] = when(is_unchanged, columns[name]).otherwise(updated)
    remaining = deduplicated.filter(is_unchanged | (col("n_removed") < col("n_bytes")))
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or modified item from the ``benchmark`` table.

    Each row is checked on its own text, so null and empty texts are kept.
    """
    with Workspace(spark) as workspace:
        leaks = workspace.keep(
            find_leaks(docs, read_table(spark, sf_dir, "benchmark"), workspace)
        )
    return drop_contaminated(docs, leaks)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per piece, with its ``ids`` and sequence position.

    A null or empty text yields a piece with a single end token. Use ``assemble_sequences`` to
    concatenate the pieces.
    """
    pieces = split_into_pieces(docs, Vocabulary.load(spark, VOCABULARY_FILE, end_id=0))
    with Workspace(spark) as workspace:
        return write_table(
            pack_pieces(pieces, workspace), new_shared_path(spark, "sequences")
        )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Tables are written to the session's shared directory. Only the final table is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filters:
            previous_docs, docs = docs, workspace.save(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where to write the table of sequences")
    options = parser.parse_args()
    placed = run(build_session("corpus-pipeline"), options.data_dir)
    assemble_sequences(placed).write.parquet(options.output)
