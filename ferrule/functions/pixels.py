"""Pixel buffers.

Images arrive as row-major, channel-last byte strings. ``to_rgb`` is one
built-in regex pass over the bytes decoded as ISO-8859-1 (each byte maps to
exactly one character with the same code). Reordering and pooling need random
access to every byte, which Spark's array lambdas would re-evaluate per element,
so those run as Arrow-batched pandas UDFs that reshape whole batches with NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LATIN1 = "ISO-8859-1"


def to_rgb(pixels: Column, channels: Column) -> Column:
    """Three-channel bytes: a one-channel image repeats each value three times,
    a three-channel image is copied."""
    grey3 = F.encode(F.regexp_replace(F.decode(pixels, _LATIN1), "(?s)(.)", "$1$1$1"), _LATIN1)
    return F.when(channels == 3, pixels).when(channels == 1, grey3)


def from_bgr(data: Column, channels: Column) -> Column:
    """Three-channel R, G, B bytes of an image whose bytes come as grey, B, G, R or B, G, R and opacity."""
    text = F.decode(data, _LATIN1)
    turned = F.when(channels == 4, F.regexp_replace(text, "(?s)(.)(.)(.).", "$3$2$1")).otherwise(F.regexp_replace(text, "(?s)(.)(.)(.)", "$3$2$1"))
    return F.when(channels == 1, to_rgb(data, channels)).otherwise(F.encode(turned, _LATIN1))


def n_bytes(height: Column, width: Column, channels: Column) -> Column:
    """Bytes that an image of this size takes; a double, so that no header can overflow it."""
    return height.cast("double") * width * channels


def _stack(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series):
    """Yield (row positions, uint8 array n x H x W x C) per distinct shape in a batch."""
    shapes = pd.DataFrame({"h": h.to_numpy(), "w": w.to_numpy(), "c": c.to_numpy()})
    for (hh, ww, cc), idx in shapes.groupby(["h", "w", "c"]).indices.items():
        buf = b"".join(pixels.iloc[idx].tolist())
        yield idx, np.frombuffer(buf, dtype=np.uint8).reshape(len(idx), int(hh), int(ww), int(cc))


def _chw(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series, scale: float, offset: float) -> pd.Series:
    out = [None] * len(pixels)
    for idx, arr in _stack(pixels, h, w, c):
        vals = (arr.transpose(0, 3, 1, 2).reshape(len(idx), -1).astype(np.float32) * np.float32(scale)
                + np.float32(offset))
        for j, i in enumerate(idx):
            out[i] = vals[j]
    return pd.Series(out)


@F.pandas_udf(T.ArrayType(T.FloatType()))
def _chw_unit(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    return _chw(pixels, h, w, c, 1.0 / 255.0, 0.0)


@F.pandas_udf(T.ArrayType(T.FloatType()))
def _chw_signed(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    return _chw(pixels, h, w, c, 1.0 / 127.5, -1.0)


def channels_first(pixels: Column, height: Column, width: Column, channels: Column, signed: bool = False) -> Column:
    """HWC bytes to a CHW float array: entry c*H*W + y*W + x is byte (y, x, c)
    divided by 255 (``signed=False``, range [0, 1]) or divided by 127.5 minus 1
    (``signed=True``, range [-1, 1]). Pixels must hold H*W*C bytes."""
    fn = _chw_signed if signed else _chw_unit
    return fn(pixels, height, width, channels)


def _pool(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series, k: int, grey: bool,
          scale: float, offset: float) -> pd.Series:
    out = [None] * len(pixels)
    for idx, arr in _stack(pixels, h, w, c):
        n, hh, ww, cc = arr.shape
        x = arr.astype(np.float64)
        if grey:
            x = x.mean(axis=3, keepdims=True)
        p = x[:, : hh // k * k, : ww // k * k, :].reshape(n, hh // k, k, ww // k, k, x.shape[3]).mean(axis=(2, 4))
        vals = p.transpose(0, 3, 1, 2).reshape(n, -1) * scale + offset
        for j, i in enumerate(idx):
            out[i] = vals[j]
    return pd.Series(out)


def _shares(size: int, cells: int) -> np.ndarray:
    """cells x size weights that average a line of pixels over equal stretches."""
    edges = np.linspace(0, size, cells + 1)
    at = np.arange(size)
    overlap = np.minimum(edges[1:, None], at + 1) - np.maximum(edges[:-1, None], at)
    return np.clip(overlap, 0, None) * cells / size


def grey_grid(pixels: Column, height: Column, width: Column, channels: Column, cells: int) -> Column:
    """Grey image of any size averaged over a grid of cells x cells equal areas, in [0, 1]."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def pool(p: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
        out = [None] * len(p)
        for idx, arr in _stack(p, h, w, c):
            grey = arr.astype(np.float64).mean(axis=3) / 255.0
            grid = _shares(grey.shape[1], cells) @ grey @ _shares(grey.shape[2], cells).T
            for j, i in enumerate(idx):
                out[i] = grid[j].ravel()
        return pd.Series(out)

    return pool(pixels, height, width, channels)


def pooled_channels(pixels: Column, height: Column, width: Column, channels: Column, k: int,
                    scale: float = 1.0 / 127.5, offset: float = -1.0) -> Column:
    """Per-channel k x k average pooling, channel-first, each mean * scale + offset."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def pool(p: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
        return _pool(p, h, w, c, k, False, scale, offset)

    return pool(pixels, height, width, channels)
