"""SetSketch registers: small mergeable summaries of sets that tell how much two sets share.

Each register keeps the smallest of the exponential variables that the members
of a set draw for it, rounded down on an exponential scale. The registers of a
union are the larger ones of both sides, and two sets agree in a register about
as often as their Jaccard similarity says.
"""

from __future__ import annotations

import numpy as np

from .words import mix

#: Base of the register scale, rate of the exponential variables, and largest register value.
BASE, RATE, TOP = 1.001, 20.0, 65535


def registers(members: np.ndarray, count: int) -> np.ndarray:
    """The registers of a set of 64-bit hashes, as unsigned 16-bit values; all 0 for an empty set."""
    factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros(count, np.uint16)
    for first in range(0, len(members), 4096):
        least = (members[first : first + 4096, None] * factors).min(axis=0)
        draw = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
        level = np.clip(np.floor(1 - np.log(draw) / np.log(BASE)), 0, TOP)
        out = np.maximum(out, level.astype(np.uint16))
    return out


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, steps: int = 200) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of register rows, given the sizes of both sets.

    The likelihood is that of the numbers of registers where the first side is
    larger, where the second is, and where both agree.
    """
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - larger - smaller
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    tried = np.linspace(0, 1, steps + 1)[None, :] * np.minimum(share_a / share_b, share_b / share_a)

    def differs(x):
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    up, down = differs(share_a - share_b * tried), differs(share_b - share_a * tried)
    fit = larger * np.log(up) + smaller * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-12, 1))
    return tried[np.arange(len(a)), fit.argmax(axis=1)]
