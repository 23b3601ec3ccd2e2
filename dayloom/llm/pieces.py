"""SentencePiece encoding and decoding.

Texts are normalised using the model's rules and split into words that start with the space marker.
Each task sorts the distinct words in a block of texts, segments each once with the shared-prefix
search in :mod:`dayloom.llm.piece_search`, and looks up the token IDs for every occurrence. No
shuffle is needed.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dayloom.llm.buffers import binary_array, blocks, flatten_bytes
from dayloom.llm.piece_search import BpeSegmenter, UnigramSegmenter

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_BLOCK_BYTES = 2**23
_SPANS_WORDS = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}")
_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


class PieceModel:
    """A unigram or BPE model, loaded on the driver and broadcast to the executors.

    Models with user-defined symbols are not supported.
    """

    def __init__(self, model_file: str):
        self._processor = model = SentencePieceProcessor(model_file=model_file)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for token_id in range(len(model)):
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                self._byte_ids[ord(surfaces[-1])] = token_id
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                self._ids[piece] = token_id
        if any(map(_SPANS_WORDS.search, self._ids)):
            raise ValueError("the model has pieces that span words")
        self._surfaces = pa.array(surfaces, pa.binary())
        # Decoding strips the space marker that normalisation prepends to a text's first piece.
        self._opening = np.zeros(len(model), bool)
        word_start_ids = [
            token_id
            for piece, token_id in self._ids.items()
            if piece.startswith(SPACE_MARKER)
        ]
        self._opening[word_start_ids] = model.normalize("a").startswith(SPACE_MARKER)

        scores = {
            piece: model.get_score(token_id) for piece, token_id in self._ids.items()
        }
        is_bpe = all(score.is_integer() for score in scores.values())
        self._search = (BpeSegmenter if is_bpe else UnigramSegmenter)(scores)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as lists of token IDs. The input must not contain nulls."""
        normalize = self._processor.normalize
        normalized = pa.array(
            (normalize(text.as_py()).encode() for text in texts), pa.large_binary()
        )
        words, word_offsets = _split_marked_words(normalized)
        words = words.dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        distinct_words = (
            words.dictionary.take(order)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        ids_per_word = self._ids_of_sorted(distinct_words).take(
            order.argsort()[words.indices.to_numpy()]
        )
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token IDs to text. Each byte piece that is invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        flat_ids = pc.if_else(
            in_vocab.fill_null(False), flat_ids, np.int32(self._processor.unk_id())
        )
        data, byte_offsets = flatten_bytes(self._surfaces.take(flat_ids))
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        non_empty = starts < ends
        first_ids = flat_ids.to_numpy()[
            np.searchsorted(byte_offsets, starts[non_empty], "right") - 1
        ]
        starts[non_empty] += self._opening[first_ids]
        return pa.array(
            (_text(data[a:b].tobytes()) for a, b in zip(starts, ends)), pa.string()
        )

    def _ids_of_sorted(self, words: Sequence[str]) -> pa.ListArray:
        ids, offsets = array("i"), array("i", [0])
        vocab = self._ids
        unk_id = self._processor.unk_id()
        for pieces in self._search.cut_sorted(words):
            for piece in pieces:
                if piece in vocab:
                    ids.append(vocab[piece])
                elif self._byte_ids:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
                elif len(ids) == offsets[-1] or ids[-1] != unk_id:
                    ids.append(unk_id)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each input row, returning ``doc_id``, ``ids``, ``n_tokens`` and ``lossless``.

    Null or empty text produces no IDs, and no BOS or EOS token is added. ``lossless`` indicates
    whether the text round-trips through decoding, which normalisation or a literal space marker can
    prevent. Texts are never truncated, duplicate rows are preserved, and empty input yields no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", _BLOCK_BYTES):
            texts = block["text"].fill_null("")
            ids = broadcast_model.value.encode(texts)
            lossless = pc.equal(broadcast_model.value.decode(ids), texts)
            columns = {
                "ids": ids,
                "n_tokens": ids.value_lengths(),
                "lossless": lossless,
            }
            yield pa.record_batch({"doc_id": block["doc_id"], **columns})

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(
        encode_batches,
        _schema_with_doc_id(texts, "ids array<int>, n_tokens int, lossless boolean"),
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row into ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string. Control tokens are omitted, and null or
    out-of-vocabulary IDs decode as the unknown token.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "text", broadcast_model.value.decode(batch["ids"])
            )

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    return encoded.select("doc_id", ids).mapInArrow(
        decode_batches, _schema_with_doc_id(encoded, "text string")
    )


def _schema_with_doc_id(df: DataFrame, columns_ddl: str) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}, {columns_ddl}"


def _split_marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of space markers; return the words and per-text word offsets."""
    data, offsets = flatten_bytes(texts)
    marker = SPACE_MARKER.encode()
    marker_pos = np.flatnonzero(data == marker[0])
    marker_pos = marker_pos[
        (data[marker_pos + 1] == marker[1]) & (data[marker_pos + 2] == marker[2])
    ]
    starts = np.zeros(len(data) + 1, bool)
    starts[marker_pos] = True
    starts[marker_pos + len(marker)] = False
    starts[offsets] = True
    starts = np.flatnonzero(starts)
    return binary_array(data, starts), np.searchsorted(starts, offsets)


def _text(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )
