"""Recursive (IIR) filters as linear state-space systems, run block-wise in NumPy.

A filter y[n] = sum b[k] x[n-k] - sum a[k] y[n-k] is held in transposed direct
form II: a state vector ``s`` of ``order`` values with

    y[n] = C s + D x[n],   s' = A s + B x[n].

Because the system is linear, a recording can be cut into chunks that are
filtered independently from a zero state; a chunk's true output is its
zero-state output plus the response to the state it inherits, and inherited
states follow from a short scan over chunk summaries. :func:`LinearFilter.run`
does the per-chunk work with matrix products over blocks of 64 samples.
"""

from __future__ import annotations

import cmath
import math

import numpy as np

# Third-order Butterworth low-pass filters for 50 Hz sampling (bilinear
# transform): denoising at 20 Hz, and the gravity component at 0.3 Hz.
# Coefficients b0..b3 and a1..a3 (a0 = 1).
LOWPASS_20HZ_B = (0.527624382502, 1.582873147506, 1.582873147506, 0.527624382502)
LOWPASS_20HZ_A = (1.0, 1.760041880343, 1.182893262038, 0.278059917635)
GRAVITY_03HZ_B = (6.451849129049e-06, 1.935554738715e-05, 1.935554738715e-05, 6.451849129049e-06)
GRAVITY_03HZ_A = (1.0, -2.924606235451, 2.852027818594, -0.92736996835)


def butterworth_lowpass(order: int, cutoff_hz: float, rate_hz: float) -> tuple[np.ndarray, np.ndarray]:
    """Digital Butterworth low-pass coefficients (b, a) by the bilinear transform
    with a pre-warped cutoff, normalised to unit gain at 0 Hz."""
    fs2 = 2.0 * rate_hz
    warped = fs2 * math.tan(math.pi * cutoff_hz / rate_hz)
    poles = [
        warped * cmath.exp(1j * math.pi * (2 * k + order + 1) / (2 * order)) for k in range(order)
    ]
    z_poles = [(fs2 + p) / (fs2 - p) for p in poles]
    a = np.real(np.poly(z_poles))
    b = np.real(np.poly([-1.0] * order))
    b = b * (np.sum(a) / np.sum(b))
    return b, a


def cascade(first: "LinearFilter", second: "LinearFilter") -> "LinearFilter":
    """The filter that applies ``first`` and then ``second``."""
    return LinearFilter(np.convolve(first.b, second.b), np.convolve(first.a, second.a))


class LinearFilter:
    """A causal IIR filter with zero initial state unless a state is given."""

    def __init__(self, b, a, block: int = 64):
        a = np.asarray(a, dtype=float)
        b = np.asarray(b, dtype=float) / a[0]
        a = a / a[0]
        order = max(len(a), len(b)) - 1
        b = np.pad(b, (0, order + 1 - len(b)))
        a = np.pad(a, (0, order + 1 - len(a)))
        self.b, self.a, self.order, self.block = b, a, order, block
        A = np.zeros((order, order))
        A[:, 0] = -a[1:]
        A[: order - 1, 1:] = np.eye(order - 1)
        self.A = A
        self.B = b[1:] - a[1:] * b[0]
        self.C = np.zeros(order)
        self.C[0] = 1.0
        self.D = b[0]
        powers = [np.eye(order)]
        for _ in range(block):
            powers.append(A @ powers[-1])
        self._powers = powers
        self._O = np.vstack([self.C @ powers[k] for k in range(block)])
        h = np.array([self.D] + [self.C @ powers[k - 1] @ self.B for k in range(1, block)])
        idx = np.arange(block)
        lag = idx[:, None] - idx[None, :]
        self._H = np.where(lag >= 0, h[np.clip(lag, 0, block - 1)], 0.0)
        self._G = np.column_stack([powers[block - 1 - j] @ self.B for j in range(block)])

    def zero_state(self) -> np.ndarray:
        return np.zeros(self.order)

    def advance(self, state: np.ndarray, steps: int) -> np.ndarray:
        """The state after ``steps`` samples of zero input."""
        return np.linalg.matrix_power(self.A, int(steps)) @ state

    def run(self, x: np.ndarray, state: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Filter ``x`` from ``state``; return the output and the final state."""
        x = np.asarray(x, dtype=float)
        s = self.zero_state() if state is None else np.asarray(state, dtype=float).copy()
        n, blk = len(x), self.block
        m, r = divmod(n, blk)
        y = np.empty(n)
        if m:
            X = x[: m * blk].reshape(m, blk)
            Y = X @ self._H.T
            Z = X @ self._G.T
            S = np.empty((m, self.order))
            a_blk = self._powers[blk]
            for i in range(m):
                S[i] = s
                s = a_blk @ s + Z[i]
            y[: m * blk] = (Y + S @ self._O.T).ravel()
        if r:
            tail = x[m * blk:]
            y[m * blk:] = self._H[:r, :r] @ tail + self._O[:r] @ s
            s = self._powers[r] @ s + self._G[:, blk - r:] @ tail
        return y, s


LOWPASS_20HZ = LinearFilter(LOWPASS_20HZ_B, LOWPASS_20HZ_A)
GRAVITY_03HZ = LinearFilter(GRAVITY_03HZ_B, GRAVITY_03HZ_A)
