"""End-to-end tests for the corpus pipeline."""

import numpy as np

import corpus_pipeline
from linkloom import Workspace
from tests.llm.corpora import edited, reference_encoder, generate_text
from tests.support.faults import simulate_executor_loss
from tests.support.plain import frame

SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, score string, before string"
)


def write_input_tables(spark, data_dir, rows, benchmark_rows):
    document_rows = [(*row, len(row[1] or ""), "own score", None) for row in rows]
    frame(spark, document_rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_applies_and_preserves_clean_documents(spark, work, tmp_path):
    clean_rows = [
        (n, generate_text(150, n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    clean_rows += [
        (20, generate_text(9000, 20), None),
        (None, generate_text(80, 21), "aa"),
    ]
    benchmark_text = generate_text(25, "item")
    passage = " ".join(clean_rows[0][1].split()[40:100])
    rows = [
        *clean_rows,
        clean_rows[3],
        *((100 + n, text, "aa") for n, text in enumerate([None, "", "12 345 !!"])),
        (200, edited(clean_rows[1][1], 1, 200), "bb"),
        (201, clean_rows[2][1], "aa"),
        (300, f"{generate_text(90, 300)} {passage} {generate_text(90, 301)}", "aa"),
        (400, f"{generate_text(90, 400)} {edited(benchmark_text, 1, 400)}", "aa"),
    ]
    data_dir = write_input_tables(spark, tmp_path, rows, [(1, benchmark_text)])
    docs_df, remaining_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        previous_df, docs_df = docs_df, work.save(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == previous_df.dtypes
        remaining_ids.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id >= 100").collect())
        )
    assert remaining_ids == [[200, 201, 300, 400], [300, 400], [300, 400], [300]]

    output_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert docs_df.count() == len(clean_rows) + 1
    assert all(
        tuple(output_by_id[row[0]]) == (*row, len(row[1]), "own score", None)
        for row in clean_rows
    )
    assert passage[100:-100] not in output_by_id[300].text
    assert output_by_id[300].text.startswith(generate_text(90, 300))
    assert output_by_id[300].n_chars == len(output_by_id[300].text)

    pieces = sorted(pack(spark, docs_df, data_dir).collect(), key=lambda row: row.piece)
    encode = reference_encoder("word_bpe_49k.json", 0)
    for doc_id, row in output_by_id.items():
        token_bytes = b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id)
        assert np.frombuffer(token_bytes, "<u4").tolist() == encode(row.text)


def test_pipeline_recovers_from_executor_loss_after_each_save(
    spark, tmp_path, monkeypatch
):
    original_save = Workspace.save

    def save_with_executor_loss(work, df, **metrics):
        saved_df = original_save(work, df, **metrics)
        simulate_executor_loss(spark)
        return saved_df

    clean_texts = {n: generate_text(150, n) for n in range(8)}
    benchmark_text = generate_text(25, "item")
    texts = clean_texts | {
        20: clean_texts[0],
        21: edited(clean_texts[1], 1, 21),
        22: f"{generate_text(90, 22)} {benchmark_text}",
    }
    data_dir = write_input_tables(
        spark, tmp_path, [(*row, "aa") for row in texts.items()], [(1, benchmark_text)]
    )
    monkeypatch.setattr(Workspace, "save", save_with_executor_loss)
    pieces_df = corpus_pipeline.run(spark, data_dir)
    simulate_executor_loss(spark)
    actual = sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
        for row in pieces_df.collect()
    )
    encode = reference_encoder("word_bpe_49k.json", 0)
    assert actual == [(doc_id, encode(text)) for doc_id, text in clean_texts.items()]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
