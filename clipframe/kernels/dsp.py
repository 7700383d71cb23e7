"""Spectral kernels on NumPy arrays, evaluated per clip inside Spark tasks.

Conventions: frames are centred (n_fft/2 zeros added at both ends), frame t
starts at t x hop, the window is the periodic Hann window, the FFT is the
unnormalised real FFT and bin k lies at k x rate / n_fft Hz. Mel bands follow
the Slaney scale with area-normalised triangles applied to squared magnitude.
Matrices (window, mel filters, DCT) are built once per task and cached.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np


def hz_to_mel(f):
    f = np.asarray(f, dtype=np.float64)
    lin = 3.0 * f / 200.0
    log = 15.0 + 27.0 * np.log(np.maximum(f, 1e-12) / 1000.0) / math.log(6.4)
    return np.where(f < 1000.0, lin, log)


def mel_to_hz(m):
    m = np.asarray(m, dtype=np.float64)
    lin = 200.0 * m / 3.0
    log = 1000.0 * np.exp((m - 15.0) * math.log(6.4) / 27.0)
    return np.where(m < 15.0, lin, log)


@lru_cache(maxsize=16)
def hann(n: int) -> np.ndarray:
    i = np.arange(n, dtype=np.float64)
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * i / n)


@lru_cache(maxsize=16)
def mel_filters(rate: int, n_fft: int, n_mels: int) -> np.ndarray:
    """(n_mels, n_fft // 2 + 1) Slaney triangles from 0 Hz to rate / 2."""
    edges = mel_to_hz(np.linspace(hz_to_mel(0.0), hz_to_mel(rate / 2.0), n_mels + 2))
    freqs = np.arange(n_fft // 2 + 1, dtype=np.float64) * rate / n_fft
    lower = edges[:-2, None]
    centre = edges[1:-1, None]
    upper = edges[2:, None]
    rise = (freqs[None, :] - lower) / (centre - lower)
    fall = (upper - freqs[None, :]) / (upper - centre)
    w = np.maximum(0.0, np.minimum(rise, fall))
    return w * (2.0 / (upper - lower))


@lru_cache(maxsize=16)
def dct_matrix(n_out: int, m: int) -> np.ndarray:
    """Orthonormal DCT-II rows 0..n_out-1 over m inputs."""
    k = np.arange(n_out, dtype=np.float64)[:, None]
    i = np.arange(m, dtype=np.float64)[None, :]
    d = np.cos(np.pi * k * (2 * i + 1) / (2.0 * m))
    scale = np.full((n_out, 1), math.sqrt(2.0 / m))
    scale[0, 0] = math.sqrt(1.0 / m)
    return d * scale


def frames(x: np.ndarray, n_fft: int, hop: int, pad: str = "zero") -> np.ndarray:
    """(n_frames, n_fft) centred frames; 1 + len(x) // hop of them."""
    x = np.asarray(x, dtype=np.float64)
    half = n_fft // 2
    if pad == "edge":
        padded = np.concatenate([np.full(half, x[0]), x, np.full(half, x[-1])])
    else:
        padded = np.concatenate([np.zeros(half), x, np.zeros(half)])
    count = 1 + len(x) // hop
    # A strided view (no copy): frame t is padded[t * hop : t * hop + n_fft].
    return np.lib.stride_tricks.sliding_window_view(padded, n_fft)[::hop][:count]


def spectrum(x: np.ndarray, n_fft: int, hop: int) -> np.ndarray:
    """Complex STFT, (n_fft // 2 + 1, n_frames)."""
    return np.fft.rfft(frames(x, n_fft, hop) * hann(n_fft)[None, :], axis=1).T


def mel_power(x: np.ndarray, rate: int, n_fft: int, hop: int, n_mels: int) -> np.ndarray:
    """(n_mels, n_frames) mel-band power."""
    power = np.abs(spectrum(x, n_fft, hop)) ** 2
    return mel_filters(rate, n_fft, n_mels) @ power


def power_to_db(s: np.ndarray, ref: str = "max", top_db: float = 80.0) -> np.ndarray:
    """Decibels against 1.0 (``one``) or the clip maximum (``max``), floored top_db below the peak."""
    r = float(np.max(s)) if ref == "max" else 1.0
    db = 10.0 * np.log10(np.maximum(s, 1e-10)) - 10.0 * math.log10(max(r, 1e-10))
    return np.maximum(db, db.max() - top_db)


def mfcc(log_mel: np.ndarray, n_mfcc: int = 13) -> np.ndarray:
    return dct_matrix(n_mfcc, log_mel.shape[0]) @ log_mel


def centroid_rolloff(x: np.ndarray, rate: int, n_fft: int = 2048, hop: int = 512, roll: float = 0.85):
    """Per-frame spectral centroid and roll-off (Hz) from plain magnitude; silent frames give 0."""
    mag = np.abs(spectrum(x, n_fft, hop))
    freqs = np.arange(mag.shape[0], dtype=np.float64) * rate / n_fft
    total = mag.sum(axis=0)
    safe = np.where(total > 0, total, 1.0)
    centroid = np.where(total > 0, (freqs[:, None] * mag).sum(axis=0) / safe, 0.0)
    cum = np.cumsum(mag, axis=0)
    reached = cum >= roll * total[None, :]
    first = np.argmax(reached, axis=0)
    rolloff = np.where(total > 0, freqs[first], 0.0)
    return centroid, rolloff


def zero_crossing_rate(x: np.ndarray, frame: int = 2048, hop: int = 512, tol: float = 1e-10) -> np.ndarray:
    """Share of sign changes per frame; values >= -tol count as positive; edges repeat the end samples."""
    f = frames(x, frame, hop, pad="edge")
    positive = f >= -tol
    changes = (positive[:, 1:] != positive[:, :-1]).sum(axis=1)
    return changes / float(frame)


def resample(x: np.ndarray, native: int, target: int) -> np.ndarray:
    """Band-limited (FFT) resampling to ceil(n x target / native) samples."""
    x = np.asarray(x, dtype=np.float64)
    n = len(x)
    if native == target or n == 0:
        return x.copy()
    m = -(-n * target // native)
    spec = np.fft.rfft(x)
    keep = min(len(spec), m // 2 + 1)
    out = np.zeros(m // 2 + 1, dtype=np.complex128)
    out[:keep] = spec[:keep]
    if m < n and m % 2 == 0:
        out[-1] = out[-1].real
    return np.fft.irfft(out, n=m) * (m / n)


def fix_length(x: np.ndarray, rate: int, seconds: float | None, n: int | None, mode: str = "zero") -> np.ndarray:
    """Keep the first floor(seconds x rate) samples, then zero-pad/cut or mirror-pad to n."""
    x = np.asarray(x, dtype=np.float64)
    if seconds is not None:
        x = x[: int(math.floor(seconds * rate))]
    if n is None:
        return x
    if mode == "reflect":
        m = len(x)
        if m == 0:
            raise ValueError("cannot mirror-pad an empty clip")
        if m == 1:
            return np.full(n, x[0])
        p = 2 * (m - 1)
        j = np.arange(n) % p
        return x[np.minimum(j, p - j)]
    out = np.zeros(n)
    k = min(n, len(x))
    out[:k] = x[:k]
    return out
