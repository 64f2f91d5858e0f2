"""A small convolutional autoencoder applied to image tensors in Arrow batches.

Weights are user-supplied NumPy arrays (``.npz`` or a dict); ``seeded_weights``
builds a reproducible default. The forward pass is pure NumPy on a few images at
a time, so its memory doesn't depend on how rows are batched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


# Images of one forward pass: a convolution copies each pixel nine times per channel.
IMAGES_AT_ONCE = 16


def _conv(x: np.ndarray, w: np.ndarray, b: np.ndarray, stride: int) -> np.ndarray:
    """'same'-padded 3x3 convolution, x: n x c x h x w, w: out x c x 3 x 3."""
    n, c, h, wd = x.shape
    xp = np.pad(x, ((0, 0), (0, 0), (1, 1), (1, 1)))
    oh, ow = (h + stride - 1) // stride, (wd + stride - 1) // stride
    cols = np.empty((n, c, 3, 3, oh, ow), dtype=x.dtype)
    for dy in range(3):
        for dx in range(3):
            cols[:, :, dy, dx] = xp[:, :, dy : dy + stride * oh : stride, dx : dx + stride * ow : stride]
    out = np.einsum("ncyxhw,ocyx->nohw", cols, w, optimize=True)
    return out + b[None, :, None, None]


def seeded_weights(channels: int = 3, seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.RandomState(seed)

    def he(o, i):
        return rng.normal(0, np.sqrt(2.0 / (i * 9)), size=(o, i, 3, 3))

    return {
        "e1": he(8, channels), "eb1": np.zeros(8), "e2": he(16, 8), "eb2": np.zeros(16),
        "d1": he(8, 16), "db1": np.zeros(8), "d2": he(channels, 8), "db2": np.zeros(channels),
    }


def forward(x: np.ndarray, p: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(latent n x 16 x h/4 x w/4, reconstruction n x c x h x w in [-1, 1]), both float32."""
    parts = [_forward(x[i : i + IMAGES_AT_ONCE], p) for i in range(0, max(len(x), 1), IMAGES_AT_ONCE)]
    return tuple(np.concatenate([part[k].astype(np.float32) for part in parts]) for k in range(2))


def _forward(x: np.ndarray, p: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    h = np.maximum(_conv(x, p["e1"], p["eb1"], 2), 0)
    z = np.maximum(_conv(h, p["e2"], p["eb2"], 2), 0)
    u = np.repeat(np.repeat(z, 2, axis=2), 2, axis=3)
    u = np.maximum(_conv(u, p["d1"], p["db1"], 1), 0)
    u = np.repeat(np.repeat(u, 2, axis=2), 2, axis=3)
    r = np.tanh(_conv(u, p["d2"], p["db2"], 1))
    return z, r


def encode(values: Column, c: int, h: int, w: int, weights) -> Column:
    """Struct (latent array<float>, reconstruction array<float>) per CHW tensor."""

    @F.pandas_udf("latent array<float>, reconstruction array<float>")
    def run(v: pd.Series) -> pd.DataFrame:
        p = dict(np.load(weights)) if isinstance(weights, str) else weights
        if v.empty:
            return pd.DataFrame({"latent": [], "reconstruction": []})
        x = np.stack(v.to_numpy()).astype(np.float32).reshape(len(v), c, h, w)
        z, r = forward(x, p)
        return pd.DataFrame({
            "latent": list(z.reshape(len(v), -1)),
            "reconstruction": list(r.reshape(len(v), -1)),
        })

    return run(values)
