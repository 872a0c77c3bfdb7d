"""Texts of a batch as numbered words, so that work is done once for each distinct word.

Everything works on the bytes of many texts at once.  What is held grows with one slice
of texts and with nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose values are gathered at a time.
BLOCK = 100_000
#: Bytes after which a slice of texts ends.
SLICE_BYTES = 6_000_000


def in_slices(rows: pa.Array) -> Iterator[pa.Array]:
    """Texts or lists of ids in slices of bounded size; a larger one is a slice by itself."""
    if not len(rows):
        return
    sizes = np.cumsum(pc.fill_null((pc.list_value_length if pa.types.is_list(rows.type) else pc.binary_length)(rows), 0)
                      .to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1
    for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)], strict=True):
        yield rows.slice(low, high - low)


def marked_bytes(texts: pa.Array, mark: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each with ``mark`` before it, and where each text begins.

    The last entry of the second array is the end of the last text.
    """
    marked = pc.binary_join_element_wise("", texts, mark)
    first = np.frombuffer(marked.buffers()[1], np.int32)[:len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    return np.frombuffer(marked.buffers()[2] or b"", np.uint8)[:first[-1]], first


def numbered_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The number of each word of ``data``, and the distinct words as binary values."""
    offsets = np.r_[starts, len(data)].astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    found = words.dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def gathered(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of every item in ``which`` in turn, and how many each one has.

    Item i has the values from ``ends[i - 1]`` to ``ends[i]``.
    """
    first = np.r_[0, ends[:-1]] if len(ends) else ends
    sizes = (ends - first)[which]
    parts = [np.zeros(0, values.dtype)]
    for at in range(0, len(which), BLOCK):
        size = sizes[at:at + BLOCK]
        shift = first[which[at:at + BLOCK]] - (np.cumsum(size) - size)
        parts.append(values[np.repeat(shift, size) + np.arange(size.sum())])
    return np.concatenate(parts), sizes
