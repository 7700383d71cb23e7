"""WAV (RIFF) parsing into mono float samples, run inside Spark tasks.

Supported: integer PCM (format 1) of 8, 16, 24 or 32 bits and 32-bit float
(format 3). Integer b-bit samples are divided by 2^(b-1); 8-bit samples are
unsigned, so (v - 128) / 128. Channels are averaged per frame and only whole
frames present in the data chunk are used.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

EMPTY_FILE = "empty_file"
NOT_WAV = "not_wav"
UNSUPPORTED_FORMAT = "unsupported_format"
NO_SAMPLES = "no_samples"


@dataclass
class Decoded:
    sample_rate: int | None = None
    channels: int | None = None
    bits: int | None = None
    samples: np.ndarray | None = None
    reason: str | None = None
    detail: str | None = None

    @property
    def error(self) -> str | None:
        if self.reason is None:
            return None
        return f"{self.reason}: {self.detail}" if self.detail else self.reason


def _fail(reason: str, detail: str, fmt: tuple | None = None) -> Decoded:
    d = Decoded(reason=reason, detail=detail)
    if fmt is not None:
        d.sample_rate, d.channels, d.bits = fmt
    return d


def decode(data: bytes | None) -> Decoded:
    """Parse WAV bytes; failures come back as a reason instead of an exception."""
    if data is None or len(data) == 0:
        return _fail(EMPTY_FILE, "file has no bytes")
    if len(data) < 12 or data[0:4] != b"RIFF":
        return _fail(NOT_WAV, "no RIFF header")
    if data[8:12] != b"WAVE":
        return _fail(NOT_WAV, "no WAVE id at byte 8")
    pos, fmt, payload = 12, None, None
    while pos + 8 <= len(data):
        cid = data[pos:pos + 4]
        size = struct.unpack_from("<I", data, pos + 4)[0]
        body = pos + 8
        if cid == b"fmt ":
            if size < 16 or body + 16 > len(data):
                return _fail(NOT_WAV, "fmt chunk cut short")
            tag, ch, rate, _, _, bits = struct.unpack_from("<HHIIHH", data, body)
            fmt = (tag, ch, rate, bits)
        elif cid == b"data":
            payload = data[body:min(body + size, len(data))]
            if fmt is not None:
                break
        pos = body + size + (size & 1)
    if fmt is None:
        return _fail(NOT_WAV, "no fmt chunk")
    if payload is None:
        return _fail(NOT_WAV, "no data chunk")
    tag, ch, rate, bits = fmt
    meta = (rate, ch, bits)
    if ch < 1 or not ((tag == 1 and bits in (8, 16, 24, 32)) or (tag == 3 and bits == 32)):
        return _fail(UNSUPPORTED_FORMAT, f"format {tag} with {bits} bits", meta)
    width = bits // 8
    frames = len(payload) // (width * ch)
    if frames < 1:
        return _fail(NO_SAMPLES, "data chunk shorter than one frame", meta)
    raw = payload[: frames * width * ch]
    if tag == 3:
        x = np.frombuffer(raw, dtype="<f4").astype(np.float64)
    elif bits == 8:
        x = (np.frombuffer(raw, dtype=np.uint8).astype(np.float64) - 128.0) / 128.0
    elif bits == 16:
        x = np.frombuffer(raw, dtype="<i2").astype(np.float64) / 32768.0
    elif bits == 24:
        b = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 3).astype(np.int32)
        v = b[:, 0] | (b[:, 1] << 8) | (b[:, 2] << 16)
        v = np.where(v >= 1 << 23, v - (1 << 24), v)
        x = v.astype(np.float64) / float(1 << 23)
    else:
        x = np.frombuffer(raw, dtype="<i4").astype(np.float64) / float(1 << 31)
    mono = x.reshape(frames, ch).mean(axis=1)
    return Decoded(sample_rate=rate, channels=ch, bits=bits, samples=mono.astype(np.float32))


def encode_pcm16(samples: np.ndarray, sample_rate: int) -> bytes:
    """Mono 16-bit PCM WAV bytes; samples are clipped to [-1, 1] and scaled by 32767."""
    x = np.clip(np.asarray(samples, dtype=np.float64), -1.0, 1.0)
    pcm = np.round(x * 32767.0).astype("<i2").tobytes()
    header = b"RIFF" + struct.pack("<I", 36 + len(pcm)) + b"WAVE"
    fmt = b"fmt " + struct.pack("<IHHIIHH", 16, 1, 1, sample_rate, sample_rate * 2, 2, 16)
    return header + fmt + b"data" + struct.pack("<I", len(pcm)) + pcm
