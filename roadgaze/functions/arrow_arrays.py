"""Arrow arrays put together from buffers: ``pa.array`` would load pandas into every Python worker, a third of its memory."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa

from roadgaze.session import ship_by_value

ship_by_value(sys.modules[__name__])


def _there(items: list) -> pa.Buffer:
    return pa.py_buffer(np.packbits(np.array([i is not None for i in items], bool), bitorder="little"))


def _ends(items: list) -> pa.Buffer:
    return pa.py_buffer(np.cumsum([0, *(0 if i is None else len(i) for i in items)], dtype=np.int32))


def int_array(items: list[int | None], dtype: type = np.int32) -> pa.Array:
    values = np.array([i or 0 for i in items], dtype)
    return pa.Array.from_buffers(pa.from_numpy_dtype(dtype), len(items), [_there(items), pa.py_buffer(values)])


def bytes_array(items: list[bytes | np.ndarray | None], kind: pa.DataType | None = None) -> pa.Array:
    """A binary array, or a string array from UTF-8 if ``kind`` says so; items may be arrays of bytes."""
    joined = pa.py_buffer(b"".join(i for i in items if i is not None))
    return pa.Array.from_buffers(kind or pa.binary(), len(items), [_there(items), _ends(items), joined])


def int_lists(items: list[np.ndarray | None]) -> pa.Array:
    """Each array as a list of whole numbers, without a Python object for each number."""
    values = np.concatenate([np.empty(0, np.uint8), *(i for i in items if i is not None)]).astype(np.int32)
    numbers = pa.Array.from_buffers(pa.int32(), len(values), [None, pa.py_buffer(values)])
    return pa.Array.from_buffers(pa.list_(pa.int32()), len(items), [_there(items), _ends(items)], children=[numbers])


def int_values(numbers: pa.ListScalar) -> np.ndarray:
    """The whole numbers of four bytes in one item of a list array."""
    values = numbers.values
    return np.frombuffer(values.buffers()[1], np.int32, len(values), 4 * values.offset)
