"""Byte-level BPE for DataFrames, producing the same token ids as tiktoken given the same ranks.

Each operator runs in a single pass without a shuffle. `ranks_path` is a file on the submitting machine, and defaults
to the multilingual vocabulary in TOKENIZER_DIR. Rows are processed independently and in full, so duplicate rows
produce duplicate results and empty input returns no rows. Null texts and null lists are treated as empty. Other
columns pass through, unless overwritten by an output column of the same name.
"""

from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, length

from ballast.llm.batches import (
    make_batch_udf,
    to_binary_array,
    to_list_array,
    get_offsets,
)
from ballast.llm.frames import unpack_row, pack_row, text_or_empty
from ballast.llm.tokens.codec import Codec, TokenBatch
from ballast.llm.tokens.vocabulary import (
    build_tokenizer,
    default_ranks_path,
    read_ranks,
)

ID_BYTES = 4


def encode_texts(
    docs: DataFrame, ranks_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids`, and each token's code point offsets as `token_starts` and `token_ends`."""
    encode_udf = make_batch_udf(
        partial(_encode_with_spans, _get_codec(ranks_path)),
        "ids array<int>, starts array<int>, ends array<int>",
    )
    df = pack_row(docs, tokens=encode_udf(text_or_empty(text_column)))
    return unpack_row(
        df,
        token_ids=df.tokens.ids,
        token_starts=df.tokens.starts,
        token_ends=df.tokens.ends,
    )


def decode_ids(
    df: DataFrame, ranks_path: str | None = None, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode lists of token ids, adding the exact `decoded_bytes` and the `decoded_text`.

    If a list starts or ends mid-character, as a training window may, the fragment becomes U+FFFD in the text.
    Null and out-of-vocabulary ids become U+FFFD in both columns.
    """
    decode_udf = make_batch_udf(
        partial(_decode_lists, _get_codec(ranks_path)), "binary"
    )
    decoded = pack_row(
        df, data=decode_udf(coalesce(col(ids_column), array()).cast("array<long>"))
    )
    return unpack_row(
        decoded, decoded_bytes=decoded.data, decoded_text=text_or_empty("data")
    )


def pack_tokens(
    docs: DataFrame, ranks_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Encode texts for training, and decode them in the same pass so that a lossless round trip can be verified.

    Adds `n_tokens`, the ids as little-endian unsigned 32-bit integers in `packed_ids`, and their `decoded_bytes`.
    """
    pack_udf = make_batch_udf(
        partial(_pack_and_decode, _get_codec(ranks_path)),
        "packed binary, decoded binary",
    )
    df = pack_row(docs, tokens=pack_udf(text_or_empty(text_column)))
    token_count = (length(df.tokens.packed) / ID_BYTES).cast("long")
    return unpack_row(
        df,
        n_tokens=token_count,
        packed_ids=df.tokens.packed,
        decoded_bytes=df.tokens.decoded,
    )


def _get_codec(ranks_path: str | None) -> Codec:
    return _load_codec(ranks_path or default_ranks_path())


@cache
def _load_codec(ranks_path: str) -> Codec:
    return Codec(build_tokenizer(read_ranks(ranks_path)))


def _encode_with_spans(codec: Codec, texts: pa.Array) -> pa.Array:
    tokens = codec.encode(texts)
    lists = [
        to_list_array(values, tokens.offsets)
        for values in (tokens.ids, *codec.character_spans(texts, tokens))
    ]
    return pa.StructArray.from_arrays(lists, ["ids", "starts", "ends"])


def _decode_lists(codec: Codec, lists: pa.Array) -> pa.Array:
    offsets = get_offsets(lists)
    return codec.decode(
        TokenBatch(lists.flatten().fill_null(-1).to_numpy(), offsets - offsets[0])
    )


def _pack_and_decode(codec: Codec, texts: pa.Array) -> pa.Array:
    tokens = codec.encode(texts)
    packed = to_binary_array(tokens.ids.astype("<u4"), ID_BYTES * tokens.offsets)
    return pa.StructArray.from_arrays(
        [packed, codec.decode(tokens)], ["packed", "decoded"]
    )
