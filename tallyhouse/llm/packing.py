"""Pack a corpus into training sequences by concatenating all token ids and splitting them at a fixed length.

Token ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.duplex import with_read_ahead
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from tallyhouse.llm.frames import store, sanitize_text, use_small_batches
from tallyhouse.llm.words import SPLIT_PATTERN, WordEncoder

SEQUENCE_LENGTH = 1024
SEPARATOR_ID = 0

_TOKENS_SCHEMA = (
    "doc_id bigint, part int, tokens_before bigint, doc_tokens bigint, ids binary"
)
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_MAX_TIKTOKEN_WORD_LENGTH = 1000


def _extract_merge_ranks(tokenizer_config: dict) -> dict[bytes, int] | None:
    """Token bytes -> id, if a tokenizer is plain byte-level BPE that numbers its tokens in the order of its merges."""
    model = tokenizer_config["model"]
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer_config.get("normalizer")
        and all(token["special"] for token in tokenizer_config.get("added_tokens", ()))
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )
    if not is_plain_bpe:
        return None
    # Printable non-space bytes map to their Latin-1 characters. The rest map to U+0100, U+0101 and so on, in order.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    codepoint_to_byte = {
        256 + i: byte
        for i, byte in enumerate(sorted(set(range(256)) - set(printable_bytes)))
    }
    merged_tokens = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    tokens = [*map(chr, [*printable_bytes, *codepoint_to_byte]), *merged_tokens]
    if list(map(model["vocab"].get, tokens)) != list(range(len(tokens))):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }


def _build_word_encoder(
    tokenizer_json: str, ranks: dict[bytes, int] | None
) -> WordEncoder:
    """Build a WordEncoder. Given merge ranks, it uses tiktoken (several times faster) for all but very long words."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    fast_encoder = ranks and tiktoken.Encoding(
        "packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(word: str) -> bytes:
        use_tiktoken = fast_encoder and len(word) <= _MAX_TIKTOKEN_WORD_LENGTH
        ids = (
            fast_encoder.encode_ordinary(word)
            if use_tiktoken
            else tokenizer.encode(word, add_special_tokens=False).ids
        )
        return struct.pack(f"<{len(ids)}I", *ids)

    return WordEncoder(partial(map, encode), by_words=bool(ranks))


def _tokenize_documents(
    docs: DataFrame, tokenizer_path: str, separator_id: int
) -> DataFrame:
    """Return each document's token ids (separator appended), partition id and token offset within that partition."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _extract_merge_ranks(json.loads(tokenizer_json)))
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _build_word_encoder(*tokenizer_broadcast.value)
        total_tokens = 0
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], separator_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "tokens_before": total_tokens + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": pack_binary(ids, offsets),
                }
            )
            total_tokens += len(ids)

    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).mapInArrow(with_read_ahead(tokenize), _TOKENS_SCHEMA)


def _cut(
    batch: pa.RecordBatch, partition_offsets: np.ndarray, length: int
) -> pa.RecordBatch:
    doc_lengths = batch["doc_tokens"].to_numpy()
    doc_starts = (
        partition_offsets[batch["part"].to_numpy()] + batch["tokens_before"].to_numpy()
    )
    piece_counts = (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
    doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
    sequence_ids = concat_ranges(doc_starts // length, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
    piece_stops = np.minimum(
        doc_starts[doc_indices] + doc_lengths[doc_indices], (sequence_ids + 1) * length
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_stops - piece_starts,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts - sequence_ids * length,
            "ids": pack_binary(
                unpack_binary(batch["ids"])[0],
                4 * lengths_to_offsets(piece_stops - piece_starts),
            ),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenize documents, append ``separator_id`` to each, and pack the ids into sequences of ``length`` tokens.

    The first pass tokenizes and materializes each partition with running token counts. Prefix sums over the partition
    totals then give every document its global offset, and the second pass splits at multiples of ``length``. Tokens
    are never shuffled, and only the last sequence can be short. Document read order is preserved.

    Null or empty text produces only the separator, long documents span multiple sequences, and special token strings
    in the input are encoded as ordinary text. Rows with duplicate or null ids are packed normally, other columns are
    ignored, and an empty input produces no rows.

    Args:
        tokenizer_path: Path on the driver to a ``tokenizers`` JSON file.

    Returns:
        One boundary record per document piece: ``doc_id``, ``start`` (within the document), ``length``,
        ``doc_tokens``, ``sequence_id``, ``offset`` (within the sequence) and the piece's ``ids``.
    """
    if length < 1:
        raise ValueError("A sequence holds at least one token")
    use_small_batches(docs.sparkSession)
    tokenized_df = store(_tokenize_documents(docs, tokenizer_path, separator_id))
    # Collects only one total per input partition to the driver.
    tokens_by_partition = dict(
        tokenized_df.groupBy("part").agg(F.sum("doc_tokens")).collect()
    )
    partition_sizes = [
        tokens_by_partition.get(partition_id, 0)
        for partition_id in range(max(tokens_by_partition, default=0) + 1)
    ]
    partition_offsets = docs.sparkSession.sparkContext.broadcast(
        lengths_to_offsets(partition_sizes)
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_cut(batch, partition_offsets.value, length) for batch in batches)

    return tokenized_df.mapInArrow(with_read_ahead(split_batches), _PIECES_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, length: int = SEQUENCE_LENGTH, padding_id: int = SEPARATOR_ID
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``ids`` and the ordered piece ``boundaries``.

    A short sequence is padded to ``length``, unless its token count is a power of two.
    """
    boundary_columns = ("offset", "length", "doc_id", "start")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*boundary_columns, "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_ids = F.rpad(ids, 4 * length, F.lit(padding_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )
