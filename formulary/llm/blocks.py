"""Block-wise text processing and word hashing in Python workers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formulary.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_offsets

BLOCK_BYTES = 1 << 20
# Size multiplier for blocks that are packed for a shuffle, so that the packed rows are well filled.
SHUFFLE_SCALE = 4
_BATCH_BYTES = 2 * SHUFFLE_SCALE * BLOCK_BYTES
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def flat_map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: StructType | str,
    text: str = "text",
    scale: float = 1,
) -> DataFrame:
    """Apply ``func`` to blocks of rows. It yields zero or more output batches, each as a list of columns.

    To bound worker memory, each block holds about ``scale`` times `BLOCK_BYTES` of the ``text`` column,
    plus at most one row. Larger Arrow batches would only waste memory in both the JVM and Python, so the
    session's batch size is set to a few blocks unless it is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    block_bytes = scale * BLOCK_BYTES

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            byte_offsets = lengths_to_offsets(
                pc.binary_length(batch[text]).fill_null(0).to_numpy()
            )[:-1]
            for start, stop in pairwise(run_offsets(byte_offsets // block_bytes)):
                for columns in func(batch.slice(start, stop - start)):
                    yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, whose allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    added_schema: str,
    scale: float = 1,
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``added_schema``, computed by ``func`` for each block."""
    passthrough_schema = df.drop("text").schema

    def transform_block(block: pa.RecordBatch) -> Iterator[list]:
        yield [*block.drop_columns("text").columns, *func(block["text"])]

    schema = StructType([*passthrough_schema, *StructType.fromDDL(added_schema)])
    return flat_map_blocks(df, transform_block, schema, scale=scale)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the buffer of ``values`` as an Arrow binary array, split at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenise on ASCII whitespace and return the word starts, word ends and per-text word offsets."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def eight_grams(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans can be of any length."""
    grams, lengths = eight_grams(data), ends - starts
    hashes = mix64(
        grams[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    chunks = (
        grams[starts[spans] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - chunk_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks ^ mix64(chunk_offsets)), lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return mix64(hashes)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and the per-text word offsets."""
    data, offsets = flatten_texts(pc.ascii_lower(texts))
    starts, ends, word_offsets = word_bounds(data, offsets)
    return hash_spans(data, starts, ends), word_offsets
