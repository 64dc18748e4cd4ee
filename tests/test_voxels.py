"""Per-task helpers: TIFF decoding, the uint16 cast and chunk statistics."""

from __future__ import annotations

import numpy as np
import pytest

from tests.tiffs import make_tiff
from voxelframe.functions import tiff
from voxelframe.functions import volume as vol


@pytest.mark.parametrize("endian", ["<", ">"])
@pytest.mark.parametrize("deflate", [False, True])
@pytest.mark.parametrize("dtype", ["uint16", "int32", "float32"])
def test_pages_decode_as_written(endian, deflate, dtype):
    rng = np.random.default_rng(7)
    volume = rng.integers(0, 60000, size=(3, 5, 7)).astype(dtype)
    buf = make_tiff(volume, endian, deflate)
    _, pages = tiff.read_pages(buf)
    assert len(pages) == 3
    for k, page in enumerate(pages):
        np.testing.assert_array_equal(tiff.decode_page(buf, page), volume[k])
    reason, width, height, n_pages, _ = tiff.probe(buf)
    assert (reason, width, height, n_pages) == (None, 7, 5, 3)


def test_truncated_and_foreign_bytes_are_rejected_by_name():
    buf = make_tiff(np.arange(64, dtype="uint16").reshape(8, 8))
    assert tiff.probe(buf[: len(buf) // 3])[0] == tiff.TRUNCATED
    assert tiff.probe(b"")[0] == tiff.EMPTY
    assert tiff.probe(b'{"not": "a tiff"}')[0] == tiff.NOT_TIFF


def test_cast_truncates_then_wraps():
    values, n_changed, n_wrapped, n_rejected = vol.cast_uint16(np.array([40000, 70000, -1, 3.9], dtype="float64"))
    assert values.tolist() == [40000, 4464, 65535, 3]
    assert (n_changed, n_wrapped, n_rejected) == (3, 2, 0)
    ints, *_ = vol.cast_uint16(np.array([-1, 65536, 5], dtype="int32"))
    assert ints.tolist() == [65535, 0, 5]


def test_cast_rejects_non_finite():
    _, _, _, n_rejected = vol.cast_uint16(np.array([1.0, np.nan, np.inf], dtype="float32"))
    assert n_rejected == 2


def test_packed_bytes_are_x_fastest_little_endian():
    plane = np.array([[1, 2, 3], [4, 5, 6]], dtype="uint16")[None]
    assert vol.to_bytes(plane).hex() == "010002000300040005000600"
    assert vol.from_bytes(vol.to_bytes(plane), 3, 2, 1)[0, 0, 2] == 3


def test_checksum_weights_position():
    block = np.ones((2, 4, 8), dtype="uint16")
    n, s, c = vol.stats(block, 0, 0, 0)
    expected = sum(1 + x % 8 + 8 * (y % 4) + 32 * (z % 2) for z in range(2) for y in range(4) for x in range(8))
    assert (n, s, c) == (64, 64, expected)
    # A flip changes the checksum even though the sum is the same.
    ramp = np.arange(8, dtype="uint16").reshape(1, 2, 4)
    assert vol.stats(ramp, 0, 0, 0)[2] != vol.stats(ramp[:, ::-1, :], 0, 0, 0)[2]
