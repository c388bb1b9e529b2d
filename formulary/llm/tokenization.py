"""Encode and decode documents with a SentencePiece BPE model, matching the library's output exactly.

Each batch of texts is split at byte boundaries that no piece can span, mostly between words. Each
distinct segment is encoded once per task by `formulary.llm.prefix_table`, and the token ids are
reassembled with vectorized operations. No shuffle is required.
"""

from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from formulary.llm.blocks import binary_slices, flatten_texts, map_texts
from formulary.llm.piece_model import SPACE_MARK, PieceModel
from formulary.llm.prefix_table import PrefixTableEncoder

MAX_KNOWN_BYTES = 2 << 20
_TOKEN_ID_DTYPE = np.dtype("<u4")


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode ``(doc_id, text)`` rows as ``(doc_id, ids)``, adding the model's BOS and EOS ids.

    Null text is treated as empty and yields only those two ids. ``doc_id`` is passed through, so it
    may be null or duplicated. Returns one row per input row.
    """
    codec = _Codec(model)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = codec.encode(texts)
        return [pa.ListArray.from_arrays(offsets, ids.astype(np.int32))]

    return map_texts(documents.select("doc_id", "text"), encode_batch, "ids array<int>")


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows as ``(doc_id, text)``.

    A null list decodes to an empty string, and null ids are skipped. Each byte id that is not part of a
    valid UTF-8 sequence decodes to U+FFFD. An out-of-vocabulary id raises an error.
    """
    codec = _Codec(model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_lists = batch["ids"].fill_null([])
            offsets = id_lists.offsets.to_numpy()
            texts = codec.decode(
                id_lists.flatten().fill_null(model.begin_id).to_numpy(),
                offsets - offsets[0],
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    rows = encoded.selectExpr("CAST(doc_id AS long) AS doc_id", "ids")
    return rows.mapInArrow(decode_batches, "doc_id long, text string")


def round_trip(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Run `encode` and `decode` in a single pass, returning ``(doc_id, packed_ids, decoded)``.

    ``packed_ids`` stores the ids as little-endian unsigned 32-bit integers, the format used in training files.
    """
    codec = _Codec(model)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = codec.encode(texts)
        return [binary_slices(ids, offsets), codec.decode(ids, offsets)]

    return map_texts(
        documents.select("doc_id", "text"),
        encode_and_decode,
        "packed_ids binary, decoded string",
    )


class _Codec:
    """Batch encoder and decoder. Lookup tables are built lazily, so only the model is serialized to tasks."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._known: dict[bytes, bytes] = {}
        self._n_known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flatten_texts(pc.replace_substring(texts, SPACE_MARK, " "))
        if self._model.adds_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + np.concatenate([[0], np.cumsum(is_nonempty)])

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_seam.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_slices(data, boundaries).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._known.get
        encoded = pa.array(
            [
                get_cached(segment) or self._encode_segment(segment)
                for segment in distinct
            ],
            pa.large_binary(),
        )

        packed, segment_offsets = flatten_texts(encoded.take(segments.indices))
        offsets = (
            segment_offsets[np.searchsorted(boundaries, offsets)]
            // _TOKEN_ID_DTYPE.itemsize
        )
        bos_eos_ids = np.tile([self._model.begin_id, self._model.end_id], len(texts))
        ids = np.insert(
            packed.view(np.uint32), np.repeat(offsets, 2)[1:-1], bos_eos_ids
        )
        return ids.astype(_TOKEN_ID_DTYPE, copy=False), offsets + 2 * np.arange(
            len(offsets)
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode concatenated token id lists, delimited by ``offsets``, into texts."""
        data, id_offsets = flatten_texts(self._surfaces.take(ids))
        byte_offsets = id_offsets[offsets]
        first_nonempty = np.searchsorted(id_offsets, byte_offsets, side="right") - 1
        # Control tokens produce no text, but a UTF-8 sequence must not span one.
        boundaries = np.union1d(
            byte_offsets, id_offsets[1:][id_offsets[1:] == id_offsets[:-1]]
        )
        segments = [
            _decode_utf8(data[start:end].tobytes())
            for start, end in pairwise(boundaries.tolist())
        ]
        texts = []
        for (start, end), first in zip(
            pairwise(np.searchsorted(boundaries, byte_offsets).tolist()),
            first_nonempty.tolist(),
        ):
            text = "".join(segments[start:end])
            texts.append(
                text[1:] if text and ids[first] in self._ids_with_added_space else text
            )
        return pa.array(texts, pa.string())

    def _encode_segment(self, segment: bytes) -> bytes:
        ids, piece_ids = array("I"), self._model.ids
        for token in self._encoder.tokens(_decode_utf8(segment)):
            if token in piece_ids:
                ids.append(piece_ids[token])
            else:
                ids.extend(self._model.byte_ids[byte] for byte in token.encode())
        self._n_known_bytes += len(segment)
        if self._n_known_bytes > MAX_KNOWN_BYTES:
            self._n_known_bytes = len(segment)
            self._known.clear()
        packed = self._known[segment] = ids.tobytes()
        return packed

    @cached_property
    def _encoder(self) -> PrefixTableEncoder:
        return PrefixTableEncoder(self._model.scores)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._model.surfaces, pa.large_binary())

    @cached_property
    def _ids_with_added_space(self) -> set[int]:
        """Ids of pieces whose leading space, at the start of a text, is the dummy prefix added by encoding."""
        return {
            piece_id
            for piece, piece_id in self._model.ids.items()
            if self._model.adds_space and piece[0] == " "
        }

    @cached_property
    def _is_seam(self) -> np.ndarray:
        """Mask of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in self._model.ids for pair in pairwise(piece.encode())
        }:
            can_split[first, second] = False
        return can_split.ravel()


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8 with one U+FFFD per invalid byte, rather than Python's one per malformed sequence."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            dict.fromkeys(range(0xDC80, 0xDD00), "�")
        )
