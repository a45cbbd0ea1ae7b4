"""Serialize named arrays of arbitrary lengths into one compressed binary value to reduce disk usage."""

import pickle
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)


def bundle(**fields: np.ndarray) -> bytes:
    """Serialize the arrays, compressing each byte plane separately because high-order bytes rarely vary."""
    codec, packed = pa.Codec("zstd"), {}
    for name, values in fields.items():
        planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
        packed[name] = (
            values.dtype.str,
            values.shape,
            [codec.compress(plane.copy(), asbytes=True) for plane in planes],
        )
    return pickle.dumps(packed)


def unbundle(value: pa.Scalar) -> SimpleNamespace:
    codec, fields = pa.Codec("zstd"), {}
    for name, (dtype, shape, planes) in pickle.loads(value.as_buffer()).items():
        values = fields[name] = np.empty(shape, dtype)
        for byte_offset, plane in enumerate(planes):
            plane = np.frombuffer(codec.decompress(plane, values.size), np.uint8)
            values.ravel().view(np.uint8)[byte_offset :: values.itemsize] = plane
    return SimpleNamespace(**fields)
