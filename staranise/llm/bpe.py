"""Byte-level BPE: encode text to token ids using a merge rank file, and decode token ids back to bytes."""

import base64
from collections.abc import Mapping
from functools import cached_property, partial
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from staranise.llm.blocks import block_udf, byte_slices, flat_bytes, to_utf8_bytes
from staranise.llm.merging import PairMerger
from staranise.llm.pretokenizer import split_pieces
from staranise.llm.rows import pack_rows, unpack_rows, with_fields
from staranise.storage import files

_TOKENS = "token_ids array<int>, token_offsets array<int>"


class Vocabulary:
    """A BPE vocabulary that encodes and decodes batches of texts. A token's rank is its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if not all(bytes([value]) in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and the starting byte offset of each token."""
        data, offsets = flat_bytes(texts)
        token_ids = np.concatenate(
            [np.empty(0, np.int32), *map(self._ids_of, split_pieces(data, offsets))]
        )
        lengths = self._token_lengths.take(token_ids)
        token_starts = np.cumsum(lengths, dtype=np.int32) - lengths
        list_offsets = np.searchsorted(token_starts, offsets.astype(np.int32))
        token_starts -= np.repeat(offsets[:-1].astype(np.int32), np.diff(list_offsets))
        return pa.ListArray.from_arrays(
            list_offsets, token_ids
        ), pa.ListArray.from_arrays(list_offsets, token_starts)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. A null list is treated as empty; a null or unknown id raises an error."""
        tokens = self._tokens.take(token_ids.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        data, token_offsets = flat_bytes(tokens)
        return byte_slices(
            data,
            token_offsets[
                np.append(0, np.cumsum(token_ids.value_lengths().fill_null(0)))
            ],
        )

    def _ids_of(self, pieces: pa.Array) -> np.ndarray:
        """Encode pieces to token ids. Python merges only the distinct pieces; Arrow copies ids to each occurrence."""
        dict_encoded = pieces.dictionary_encode()
        merged_ids = self._merger.merge(np.asarray(dict_encoded.dictionary).tolist())
        return flat_bytes(
            pa.array(merged_ids, pa.large_binary()).take(dict_encoded.indices)
        )[0].view(np.int32)

    @cached_property
    def _merger(self) -> PairMerger:
        return PairMerger(self._ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.diff(flat_bytes(self._tokens)[1]).astype(np.int32)


class Tokenizer:
    """A tokenizer backed by a broadcast vocabulary. Encodes whole texts, without special tokens or a shuffle.

    Null text encodes to no tokens, and a null id array decodes to empty bytes. Duplicate rows get the same result.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tokenizer":
        """Load a rank file with one Base64 token and its rank per line. Paths without a URI scheme are read locally."""
        content = (
            files.read_text(spark, path)
            if urlparse(path).scheme
            else Path(path).read_text(encoding="ascii")
        )
        entries = (line.split() for line in content.splitlines() if line.strip())
        return cls(
            spark, {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def encode(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and ``token_offsets``, each token's starting UTF-8 offset in the text."""
        return block_udf(partial(_encode, self._vocabulary), _TOKENS)(
            to_utf8_bytes(text)
        )

    def decode(self, tokens: Column) -> Column:
        """Decode a struct containing ``token_ids`` into a struct of those ids and the ``decoded`` bytes.

        When chained directly after ``encode``, both UDFs run in the same Python worker.
        """
        return block_udf(
            partial(_decode, self._vocabulary), "token_ids array<int>, decoded binary"
        )(tokens)


def encode_documents(
    df: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Tokenize each document, adding or replacing the ``token_ids`` and ``token_offsets`` columns.

    The slice ``token_ids[i:j]`` decodes to the text's bytes from ``token_offsets[i]`` up to ``token_offsets[j]``.
    """
    return with_fields(df, tokenizer.encode(text_column))


def decode_documents(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace the binary ``decoded`` column. A partial token sequence may not decode to valid UTF-8."""
    tokens = struct(col("row")[ids_column].cast("array<int>").alias("token_ids"))
    return unpack_rows(pack_rows(df), decoded=tokenizer.decode(tokens)["decoded"])


def _encode(vocabulary: Broadcast, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    return vocabulary.value.encode(texts)


def _decode(vocabulary: Broadcast, tokens: pa.StructArray) -> tuple[pa.Array, pa.Array]:
    token_ids = tokens.field("token_ids")
    return token_ids, vocabulary.value.decode(token_ids)
