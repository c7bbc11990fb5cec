"""Test token counting, storage and packing against full-text encoding by the tokenizer libraries."""

import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from staycast.llm import jobs
from staycast.llm.arrays import RaggedArray
from staycast.llm.elias_fano import EliasFano
from staycast.llm.hilbert import hilbert_keys
from staycast.llm.packing import assemble_sequences, pack_documents
from staycast.llm.token_counts import count_tokens, with_piece_counts
from staycast.llm.token_files import read_token_files, write_token_files
from staycast.llm.token_shards import Shard
from staycast.llm.tokenizing import (
    JsonEncoder,
    TokenIdCache,
    SentencePieceEncoder,
    resolve_tokenizer_path,
)
from staycast.session import session_settings
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

BYTES = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
WORDS = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
SENTENCEPIECE_MODEL = resolve_tokenizer_path("piece_bpe_32k.model")
EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000asZéİΣß\u0301\u1100\u1161中🙂19.,!?'<|",
    "'s",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += ["\N{LOWER ONE EIGHTH BLOCK}", "Á", "</s>"]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@cache
def library(path):
    return (
        SentencePieceProcessor(model_file=path)
        if path == SENTENCEPIECE_MODEL
        else Tokenizer.from_file(path)
    )


@cache
def encoder(path):
    definition = Path(path).read_bytes()
    return (
        SentencePieceEncoder(definition)
        if path == SENTENCEPIECE_MODEL
        else JsonEncoder(definition.decode())
    )


@cache
def library_ids(path, text):
    if path == SENTENCEPIECE_MODEL:
        return library(path).encode(text or "")
    return library(path).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize(
    "path", [BYTES, WORDS, SENTENCEPIECE_MODEL], ids=["bytes", "words", "pieces"]
)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_pre_token_encoding_matches_full_text_encoding(path, texts):
    pre_tokens = encoder(path).pre_tokens(RaggedArray.of_arrow(pa.array(texts)))
    assert [ids.tolist() for ids in encoder(path).ids(pre_tokens, 7)] == [
        [*library_ids(path, t), 7] for t in texts
    ]


@pytest.mark.parametrize("path", [BYTES, WORDS], ids=["bytes", "words"])
def test_character_encoding_matches_library_at_any_word_position(path):
    text = "".join(f" {char}b{char}{char}\n{char}" for char in map(chr, range(0x1200)))
    ids = encoder(path).ids(
        encoder(path).pre_tokens(RaggedArray.of_arrow(pa.array([text]))), 0
    )
    assert ids.values[:-1].tolist() == library_ids(path, text)


def test_token_id_cache_is_bounded_and_handles_hash_collisions():
    id_cache = TokenIdCache(capacity=2)
    pre_tokens = pa.array([b"x" * 100, b"a", b"b", b"c"], pa.large_binary())
    hashes = np.array([1, 2**64 - 1, 5, 5], np.uint64)
    assert id_cache.recall(pre_tokens, hashes).to_pylist() == [None] * 4
    id_cache.add(pre_tokens, hashes, pa.array([b"X", b"A", b"B", b"C"]))
    assert id_cache.recall(pre_tokens, hashes).to_pylist() == [None, b"A", b"B", None]


def test_rejects_unsupported_pre_tokenizer():
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="not supported"):
        JsonEncoder(tokenizer.to_str())


@pytest.mark.parametrize(
    "max_common", [0, 300, 1 << 19], ids=["all shuffled", "both joins", "all broadcast"]
)
def test_token_counts_match_library(awkward, max_common):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(BYTES, text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_tuples(count_tokens(awkward, BYTES, max_common)) == sort_rows(
        expected
    )


def test_frequent_long_pre_token_does_not_skew_join(spark):
    doc_pre_tokens = spark.range(5_000).selectExpr(
        "id AS row_id", "binary(repeat('-', if(id = 0, 1, 80))) AS pre_token"
    )
    vocabulary = spark.range(1, 81).selectExpr(
        "binary(repeat('-', int(id))) AS pre_token", "id AS pieces"
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined = (
            with_piece_counts(doc_pre_tokens, vocabulary)
            .selectExpr("pieces", "spark_partition_id() AS task")
            .toPandas()
        )
    assert (
        sorted(joined.pieces) == [1] + [80] * 4_999
        and joined.task.value_counts(normalize=True).max() < 0.25
    )


def test_sentencepiece_token_counts_match_library(awkward):
    expected = [
        (doc_id, len(library_ids(SENTENCEPIECE_MODEL, text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_tuples(
        count_tokens(awkward, SENTENCEPIECE_MODEL, max_common=300), "doc_id", "n_tokens"
    ) == sort_rows(expected)
    with pytest.raises(ValueError, match="neither"):
        count_tokens(awkward, "ranks.tiktoken")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)),
    st.integers(1, 40),
    st.data(),
)
def test_elias_fano_select_decodes_any_range(values, copies, data):
    values = sorted(values * copies)
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert (
        encoded.select(0, len(values)).tolist() == values
        and encoded.select(start, stop).tolist() == values[start:stop]
    )


def test_elias_fano_size_is_near_entropy_bound():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2_000, 50_000))
    assert 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets) < 2.2 + np.log2(
        1_000
    )
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(offsets[::-1])


def test_token_files_round_trip_ids_in_order(spark, awkward, tmp_path):
    output_dir = tmp_path / "with space"
    with session_settings(spark, NO_COALESCE_CONF):
        write_token_files(awkward, str(output_dir), BYTES, end_id=0, shard_tokens=500)
    # Simulate a partial shard left by a failed task.
    (output_dir / "shards" / "000000-0000-lost.bin").write_bytes(b"half a shard")
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    expected = [
        (doc_id, [*library_ids(BYTES, text), 0])
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(
        (row.doc_id, unpack_token_ids(row.ids)) for row in rows
    ) == sort_rows(expected)
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        row.doc_id for row in rows[3:]
    )

    manifest = pq.read_table(output_dir / "manifest").drop_null().to_pylist()
    (entry,) = [
        entry
        for entry in manifest
        if entry["first_doc_id"] <= 18 <= entry["last_doc_id"]
    ]
    with Shard((output_dir / "shards" / entry["file"]).as_uri()) as shard:
        assert shard.ids(*shard.find(18)).values.tolist() == dict(expected)[18]
        assert len(shard.ids(*shard.find(1_000))) == 0
    assert (
        max(entry["part"] for entry in manifest)
        > 0
        < max(entry["task"] for entry in manifest)
    )
    with pytest.raises(ValueError, match="not a complete token shard"):
        Shard((output_dir / "shards" / "000000-0000-lost.bin").as_uri())


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_emits_each_token_once_and_fills_sequences(spark, awkward):
    with session_settings(spark, NO_COALESCE_CONF):
        packed = pack_documents(awkward, WORDS, end_id=1, sequence_length=100)
    pieces = packed.orderBy("sequence_id", "offset").collect()
    rebuilt_docs = []
    position = 0
    for piece in pieces:
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 100
        ) and piece.start == len(rebuilt_docs[-1][2])
        assert 0 < piece.length <= 100 - piece.offset
        rebuilt_docs[-1][2].extend(unpack_token_ids(piece.ids))
        position += piece.length
    expected_docs = [
        (doc_id, [*library_ids(WORDS, text), 1])
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(rebuilt_docs) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected_docs
    )
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )
    assert collect_sorted_tuples(
        pack_documents(awkward.coalesce(1), WORDS, end_id=1, sequence_length=100)
    ) == collect_sorted_tuples(packed)

    sequences = (
        assemble_sequences(packed, pad_id=9, sequence_length=100)
        .orderBy("sequence_id")
        .collect()
    )
    padding = [] if (position % 100).bit_count() == 1 else [9] * (-position % 100)
    assert (
        unpack_token_ids(b"".join(row.ids for row in sequences))
        == [id_ for *_, ids in rebuilt_docs for id_ in ids] + padding
    )


@pytest.mark.parametrize(("n_words", "length"), [(3, 4), (4, 16)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, n_words, length):
    pieces = pack_documents(
        make_documents_df(spark, [(0, "a " * n_words)]),
        WORDS,
        end_id=1,
        sequence_length=16,
    )
    assert (
        len(unpack_token_ids(assemble_sequences(pieces, 0, 16).first().ids)) == length
    )


def test_packing_clusters_documents_by_topic(spark):
    topics = [
        generate_text(topic, 25).replace(".", "").replace(",", "").split()
        for topic in range(8)
    ]
    rng = np.random.default_rng(0)
    rows = [
        (doc_id, " ".join(rng.choice(topics[doc_id % 8], 150))) for doc_id in range(400)
    ]
    first_pieces = (
        pack_documents(make_documents_df(spark, rows), WORDS, end_id=1)
        .where("start = 0")
        .orderBy("sequence_id", "offset")
    )
    same_topic = Counter(
        left.doc_id % 8 == right.doc_id % 8
        for left, right in pairwise(first_pieces.collect())
    )
    assert same_topic[True] > 0.8 * same_topic.total()


def test_empty_input_produces_empty_output(spark, no_documents, tmp_path):
    write_token_files(no_documents, str(tmp_path), BYTES, end_id=0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert (
        count_tokens(no_documents, BYTES).isEmpty()
        and pack_documents(no_documents, WORDS, end_id=1).isEmpty()
    )


def test_job_outputs_match_library_token_ids(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    }

    def checksum(ids):
        return zlib.crc32(np.array(ids, "<u4").tobytes())

    ids_by_doc = {doc_id: library_ids(BYTES, text) for doc_id, text in texts.items()}
    counts = sort_rows(
        (doc_id, len(token_ids), len(token_ids) > 512)
        for doc_id, token_ids in ids_by_doc.items()
    )
    assert (
        collect_sorted_tuples(
            jobs.token_counts(spark, tiny_dir), "doc_id", "n_tokens", "over_limit"
        )
        == counts
    )
    checksums = sort_rows(
        (doc_id, checksum([*token_ids, 0])) for doc_id, token_ids in ids_by_doc.items()
    )
    assert (
        collect_sorted_tuples(jobs.token_files(spark, tiny_dir), "doc_id", "ids_crc32")
        == checksums
    )
    for piece in jobs.packing(spark, tiny_dir).collect():
        assert piece.ids_crc32 == checksum(
            [*library_ids(WORDS, texts[piece.doc_id]), 1][piece.start :][: piece.length]
        )
