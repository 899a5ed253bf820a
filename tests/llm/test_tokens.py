"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import array, lit, posexplode

from ballast.llm import batches, queries
from ballast.llm.tokens import vocabulary
from ballast.llm.tokens.encoding import decode_ids, encode_texts, pack_tokens
from tests.llm.corpus import (
    index_by_id,
    make_documents_from_texts,
    read_table_rows,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return vocabulary.read_ranks(vocabulary.default_ranks_path())


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def make_edge_case_texts():
    rng = random.Random(3)
    fragments = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\0'aé1²!😀語à"]
    fragments += ["  ", "'s", "'ll", "the", "<|endoftext|>", "\u0301", "ñ "]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)
    ]
    return [
        None,
        "",
        " ",
        "same",
        "same",
        "word " * 200_000,
        "ab" * 5_000,
        " " * 5_000,
        *random_texts,
    ]


def test_ids_offsets_and_round_trip_on_edge_case_texts(
    spark, monkeypatch, ranks, expected_ids
):
    monkeypatch.setattr(batches, "BATCH_BYTES", 2_000)
    texts = make_edge_case_texts()
    tokenizer = vocabulary.build_tokenizer(ranks)
    docs = with_extra_columns(
        make_documents_from_texts(spark, texts), "token_ids", "tokens", "row", "data"
    )
    for row in decode_ids(encode_texts(docs)).toArrow().to_pylist():
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == expected_ids(text), text
        assert (
            list(zip(row["token_starts"], row["token_ends"], strict=True))
            == tokenizer.encode(text).offsets
        ), text
        assert (row["decoded_text"], row["decoded_bytes"], row["tokens"]) == (
            text,
            text.encode(),
            "tokens",
        )


def test_encoding_of_shuffled_vocabulary_matches_tiktoken(ranks, expected_ids):
    tokens = [token.decode(errors="ignore") for token in ranks]
    random.Random(5).shuffle(tokens)
    text = "".join(tokens)
    assert vocabulary.build_tokenizer(ranks).encode(text).ids == expected_ids(text)


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(spark, ranks):
    e_acute = [ranks[bytes([byte])] for byte in "é".encode()]
    id_lists = [e_acute, [ranks[b"a"], e_acute[0]], [-1, None, 10**9], [], None]
    df = spark.range(1).select(
        posexplode(array(*map(lit, id_lists))).alias("no", "token_ids")
    )
    decoded = decode_ids(df).orderBy("no").collect()
    assert [row.decoded_text for row in decoded] == ["é", "a�", "�" * 3, "", ""]
    assert decoded[1].decoded_bytes == b"a\xc3"


def test_empty_input_and_null_text_produce_no_tokens(spark):
    assert pack_tokens(make_documents_from_texts(spark, [])).isEmpty()
    assert pack_tokens(make_documents_from_texts(spark, [None])).select(
        "n_tokens", "packed_ids"
    ).collect() == [(0, b"")]


def test_rejects_vocabulary_without_full_byte_coverage():
    with pytest.raises(ValueError, match="every single byte"):
        vocabulary.build_tokenizer({b"a": 0})


def test_token_digests_query_matches_reference(spark, medium_data, expected_ids):
    actual = index_by_id(queries.token_digests(spark, medium_data))
    for document in read_table_rows(medium_data, "documents"):
        ids = np.array(expected_ids(document["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), document["text"].encode())
        )
        assert tuple(actual.pop(document["doc_id"]))[1:] == (len(ids), *digests)
    assert not actual
