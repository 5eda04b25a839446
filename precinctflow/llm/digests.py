"""64-bit digests of many substrings of one byte string, from running sums.

The digest of a substring is a polynomial in an odd base, taken from two
running sums and moved to a common origin, so it does not depend on where the
substring stands.
"""

from __future__ import annotations

import numpy as np

from precinctflow.llm.perfect_hash import mix

BASE = 0x2545F4914F6CDD1D
WEIGHTS = mix(np.arange(256), 7)


class Powers:
    """Powers of the base and of its inverse, computed as far as they were needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            size = max(size, 1 << 16)
            self.up, self.down = (
                np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))
                for base in (BASE, pow(BASE, -1, 1 << 64))
            )


POWERS = Powers()


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which `digests` reads any substring of `data`."""
    POWERS.reach(len(data) + 1)
    return np.append(np.uint64(0), np.cumsum(WEIGHTS[data] * POWERS.up[: len(data)], dtype=np.uint64))


def digests(sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Digest of each substring data[begin:end]."""
    return mix((sums[ends] - sums[begins]) * POWERS.down[begins], 3)
