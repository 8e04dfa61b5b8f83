"""Tests for tokenization, perfect hashing and token store round trips."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.perfect_hash import PerfectHash
from linkloom.llm.token_store import TokenStore, write_token_store
from linkloom.llm.tokens import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    documents,
    sorted_rows,
    reference_encoder,
    generate_text,
)
from tests.support.plain import frame

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
CHARACTERS = "aAsSJÉàéíßÿÞ×÷İΣ1 \n\x1c\xa0.,'<>|-\u0301\u0338語"
FRAGMENTS = [*CHARACTERS, "'ll", "<|endoftext|>", "endoftext"]


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_encoder(spark, name):
    vocabulary = Vocabulary.load(spark, name, 2)
    encode = reference_encoder(name, 2)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4
        )
    )
    def assert_matches_reference(texts):
        texts = [*texts, *EDGE_CASE_TEXTS[1:]]
        token_ids, bounds = vocabulary.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(token_ids, bounds[1:-1])] == list(
            map(encode, texts)
        )

    assert_matches_reference()


@pytest.mark.parametrize("n_keys", [0, 1, 64, 20_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.column_stack([np.arange(n_keys) // 2 - 9, np.arange(n_keys) % 2])
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(n_keys))
    assert 8 * len(serialized) < 4 * n_keys + 1000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros((2, 1), int))


def test_store_supports_ordered_reads_and_key_lookups(
    spark, work, as_if_large, tmp_path
):
    rows = [(7 * n % 200, generate_text(n, n)) for n in range(200)]
    rows += [
        *((50, generate_text(5, f"same id {n}")) for n in range(100)),
        *edge_case_rows(),
    ]
    store_dir = str(tmp_path / "a store")
    encode = reference_encoder(WORD_TOKENIZER_FILE, 2)
    docs_df = documents(spark, rows, "shard", "copy")
    write_token_store(
        docs_df,
        Vocabulary.load(spark, WORD_TOKENIZER_FILE, 2),
        store_dir,
        work,
        keys_per_part=60,
    )
    # Simulate a partial file left by a task that failed mid-write.
    Path(store_dir, "000000-lost.ids").write_bytes(b"torn")

    store = TokenStore.open(store_dir)
    fetched = sorted(
        store.fetch(store.keys(spark)).collect(), key=lambda row: row.start
    )
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in fetched]
    expected = [(doc_id, encode(text)) for doc_id, text in rows]
    assert sorted_rows(zip((row.doc_id for row in fetched), token_ids)) == sorted_rows(
        expected
    )
    assert [row.doc_id for row in fetched] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [row.start for row in fetched] == np.cumsum(
        [0, *map(len, token_ids[:-1])]
    ).tolist()
    id_counts = Counter(doc_id for doc_id, _ in rows)
    assert {row[:2] for row in fetched} == {
        (doc_id, copy) for doc_id in id_counts for copy in range(id_counts[doc_id])
    }

    shard_bytes = b"".join(
        Path(store_dir, name).read_bytes() for name in store.shards if name
    )
    assert len(store.shards) > 1
    assert np.frombuffer(shard_bytes, "<u2").tolist() == [
        token for doc_tokens in token_ids for token in doc_tokens
    ]
    assert [store.get(row.doc_id, row.copy).tolist() for row in fetched] == token_ids
    assert all(store.get(missing_id) is None for missing_id in range(1000, 1300))
    subset_df = store.fetch(frame(spark, [(7,), (1000,)], "doc_id int"))
    assert [row.doc_id for row in subset_df.collect()] == [7]


def test_heavily_duplicated_row_spans_multiple_shards(
    spark, work, as_if_large, tmp_path
):
    rows = [(1, "first"), *[(5, "the same")] * 400, (9, "last")]
    vocabulary = Vocabulary.load(spark, WORD_TOKENIZER_FILE, 2)
    encode = reference_encoder(WORD_TOKENIZER_FILE, 2)
    store = write_token_store(
        documents(spark, rows), vocabulary, str(tmp_path / "crowd"), work
    )
    shards = [
        np.fromfile(tmp_path / "crowd" / name, "<u2") for name in store.shards if name
    ]
    assert np.concatenate(shards).tolist() == [
        token for _, text in rows for token in encode(text)
    ]
    assert max(map(len, shards)) < sum(map(len, shards)) / 2
    assert store.get(5, 399).tolist() == encode("the same")
    repeated_lookup_df = store.fetch(frame(spark, [(5,)] * 400, "doc_id long"))
    assert [row[:2] for row in repeated_lookup_df.collect()] == [(5, 0)]


def test_token_ids_over_16_bits_are_not_truncated(spark, work, tmp_path):
    vocabulary = Vocabulary.load(spark, WORD_TOKENIZER_FILE, 70_000)
    store = write_token_store(
        documents(spark, [(1, "")]), vocabulary, str(tmp_path / "wide"), work
    )
    assert store.get(1).tolist() == [70_000]


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, work, tmp_path):
    args = (
        documents(spark, []),
        Vocabulary.load(spark, WORD_TOKENIZER_FILE, 2),
        str(tmp_path / "empty"),
    )
    store = write_token_store(*args, work)
    assert store.fetch(store.keys(spark)).collect() == []
    assert store.get(1) is None
    with pytest.raises(FileExistsError):
        write_token_store(*args, work)
