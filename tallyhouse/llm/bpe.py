"""Byte-level BPE encoding and decoding of a corpus using a table of merge ranks.

Token ids are stored as binary values of little-endian uint32, the format that data loaders memory-map.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.duplex import read_ahead_udf
from tallyhouse.llm.arrays import pack_binary, unpack_binary
from tallyhouse.llm.frames import sanitize_text, use_small_batches
from tallyhouse.llm.merging import NO_RANK, BpeMerger
from tallyhouse.llm.splitting import PreTokenizer, disputed_characters
from tallyhouse.llm.words import WordEncoder

_WORDS_PER_BATCH = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a token bytes -> rank mapping from a driver-local file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def encode_documents(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize each full text, adding ``ids`` and the token count ``n_tokens``. Special tokens are not recognized.

    Null or empty text produces no ids. A pre-token of n bytes takes O(n log n), and tied pairs merge leftmost first.
    No shuffle is needed: rows are processed independently, including duplicates and rows with a null id. Empty input
    produces empty output, and other columns pass through unless an output column has the same name.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    if max(ranks.values()) >= NO_RANK:
        raise ValueError(f"Ranks must be below {NO_RANK}")
    use_small_batches(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        (ranks, BpeMerger.pair_table(ranks))
    )
    char_substitutions = docs.sparkSession.sparkContext.broadcast(disputed_characters())

    @read_ahead_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split = PreTokenizer(char_substitutions.value).split
        merger = BpeMerger(*vocabulary.value)

        def encode_words(words: list[str]) -> Iterator[bytes]:
            for split_words in batched(map(split, words), _WORDS_PER_BATCH):
                ids = iter(
                    merger.encode(
                        [
                            pretoken.encode()
                            for pretokens in split_words
                            for pretoken in pretokens
                        ]
                    )
                )
                yield from [
                    b"".join(islice(ids, len(pretokens))) for pretokens in split_words
                ]

        encoder = WordEncoder(encode_words)
        return (pack_binary(*encoder.encode(texts)) for texts in batches)

    encoded = docs.withColumn("ids", encode(sanitize_text()))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


def decode_documents(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ``ids`` are treated as empty; unknown ids raise an error."""
    use_small_batches(docs.sparkSession)
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
    )

    @read_ahead_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for data, offsets in map(unpack_binary, batches):
            tokens = vocabulary.value.take(data.view("<u4"))
            if tokens.null_count:
                raise ValueError("An id is not in the vocabulary")
            decoded, token_offsets = unpack_binary(tokens)
            yield pack_binary(decoded, token_offsets[offsets // 4])

    return docs.withColumn("decoded", decode(F.coalesce("ids", F.lit(b""))))
