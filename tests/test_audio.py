import struct

import numpy as np
import pytest
from table_checks import data_dir

from clipframe.config import SERVING, TRAINING
from clipframe.kernels import dsp
from clipframe.kernels.wav import decode, encode_pcm16
from clipframe.operators import features as fx
from clipframe.plans import audio as job


def wav_bytes(frames: np.ndarray, rate: int, bits: int, tag: int = 1) -> bytes:
    """A WAV file built by hand for the test (frames: (n, channels) in [-1, 1])."""
    if tag == 3:
        raw = frames.astype("<f4").tobytes()
    elif bits == 8:
        raw = (np.round(frames * 127) + 128).astype(np.uint8).tobytes()
    elif bits == 16:
        raw = np.round(frames * 32767).astype("<i2").tobytes()
    elif bits == 24:
        v = np.round(frames * (2**23 - 1)).astype(np.int32).ravel()
        raw = b"".join(int(x & 0xFFFFFF).to_bytes(3, "little") for x in v)
    else:
        raw = np.round(frames * (2**31 - 1)).astype("<i4").tobytes()
    ch = frames.shape[1]
    fmt = struct.pack("<HHIIHH", tag, ch, rate, rate * ch * bits // 8, ch * bits // 8, bits)
    body = b"WAVE" + b"fmt " + struct.pack("<I", 16) + fmt + b"data" + struct.pack("<I", len(raw)) + raw
    return b"RIFF" + struct.pack("<I", len(body)) + body


@pytest.mark.parametrize("bits,tag", [(8, 1), (16, 1), (24, 1), (32, 1), (32, 3)])
def test_decode_formats_and_channel_average(bits, tag):
    t = np.linspace(0, 1, 400, endpoint=False)
    left, right = 0.5 * np.sin(2 * np.pi * 5 * t), -0.25 * np.ones_like(t)
    d = decode(wav_bytes(np.stack([left, right], axis=1), 8000, bits, tag))
    assert d.reason is None and d.sample_rate == 8000 and d.channels == 2 and d.bits == bits
    assert np.allclose(d.samples, (left + right) / 2, atol=2.0 / 2 ** (bits - 1) + 1e-6)


def test_decode_failures_have_reasons():
    good = wav_bytes(np.zeros((10, 1)), 16000, 16)
    assert decode(b"").reason == "empty_file"
    # made-up corrupt inputs: junk after RIFF, a cut header, an unsupported format, a data chunk with no frame
    assert decode(b"RIFF\x10\x00\x00\x00junkjunkjunk").reason == "not_wav"
    assert decode(good[:30]).reason == "not_wav"
    assert decode(wav_bytes(np.zeros((10, 1)), 16000, 16, tag=2)).reason == "unsupported_format"
    assert decode(good[:44]).reason == "no_samples"
    one = decode(wav_bytes(np.array([[0.5]]), 16000, 16))
    assert one.reason is None and len(one.samples) == 1
    truncated = decode(good[:-3])
    assert truncated.reason is None and len(truncated.samples) == 8


def test_encode_then_decode_round_trip():
    x = np.sin(np.linspace(0, 20, 1000)) * 0.8
    d = decode(encode_pcm16(x, 16000))
    assert d.sample_rate == 16000 and d.bits == 16 and np.allclose(d.samples, x, atol=1 / 32767 + 1e-6)


def test_reflect_padding_does_not_repeat_the_edge():
    assert dsp.fix_length(np.array([1.0, 2.0, 3.0]), 16000, None, 7, "reflect").tolist() == [1, 2, 3, 2, 1, 2, 3]
    assert dsp.fix_length(np.array([4.0]), 16000, None, 3, "reflect").tolist() == [4, 4, 4]
    assert dsp.fix_length(np.arange(5.0), 2, 1.0, 4, "zero").tolist() == [0, 1, 0, 0]


def test_dct_is_orthonormal():
    d = dsp.dct_matrix(64, 64)
    assert np.allclose(d @ d.T, np.eye(64), atol=1e-10)


def test_tone_centroid_rolloff_and_silence():
    t = np.arange(64000) / 16000
    x = 0.5 * np.sin(2 * np.pi * 1000 * t)
    c, r = dsp.centroid_rolloff(x, 16000)
    assert abs(np.median(c) - 1000) < 20 and np.all(r <= 8000)
    c0, r0 = dsp.centroid_rolloff(np.zeros(64000), 16000)
    assert np.all(c0 == 0) and np.all(r0 == 0)
    mel = dsp.mel_power(np.zeros(64000), 16000, 1024, 512, 64)
    assert np.all(dsp.power_to_db(mel, "max") == 0) and np.all(dsp.power_to_db(mel, "one") == -100)


def test_zero_crossing_rate_of_alternating_signal():
    x = np.tile([0.5, -0.5], 32000)
    z = dsp.zero_crossing_rate(x)
    assert z.shape == (126,) and abs(z[60] - 2047 / 2048) < 1e-12 and np.all((z >= 0) & (z < 1))


def test_vector_lengths():
    x = np.random.default_rng(1).normal(size=50000) * 0.1
    mel = dsp.mel_power(dsp.fix_length(x, 16000, 1.5, 64000), 16000, 1024, 512, 64)
    assert mel.shape == (64, 126)
    assert SERVING.frames() == 126 and 64 * 126 + 13 * 126 + 3 * 126 == 10080
    assert 64 * 126 + 13 * 126 + TRAINING.embedding_dim == 10470


def test_mel_filters_cover_the_band():
    w = dsp.mel_filters(16000, 1024, 64)
    assert w.shape == (64, 513) and np.all(w >= 0) and np.all(w.sum(axis=1) > 0)


def test_resample_length_and_tone():
    t = np.arange(22050) / 22050
    y = dsp.resample(np.sin(2 * np.pi * 440 * t), 22050, 16000)
    assert len(y) == 16000
    assert np.allclose(y[2000:14000], np.sin(2 * np.pi * 440 * np.arange(16000) / 16000)[2000:14000], atol=1e-3)


@pytest.fixture(scope="module")
def files(spark):
    from clipframe.sources.tables import Tables

    return Tables(spark, data_dir("odd")).clip_files


def test_frame_series_and_profile(spark):
    folder = data_dir("sf0.01")
    n = job.spectral_centroid(spark, folder).count()
    fs = job.frame_series(spark, folder)
    assert fs.count() == 126 * n
    for r in job.feature_profile(spark, folder).collect():
        assert sum(r.hist) == 10080 and r.min_value <= r.mean_value <= r.max_value and r.std_value >= 0


def test_kernel_computes_only_the_blocks_asked_for(monkeypatch):
    import pyarrow as pa

    sizes = []
    spectrum = dsp.spectrum
    monkeypatch.setattr(dsp, "spectrum", lambda x, n_fft, hop: sizes.append(n_fft) or spectrum(x, n_fft, hop))
    clip = encode_pcm16(0.5 * np.sin(np.arange(24000) / 7), 16000)
    clips = pa.RecordBatch.from_pydict({"path": ["a.wav"], "content": [clip]})

    def transforms(preset, outputs):
        sizes.clear()
        rows = [r for b in fx._kernel(preset, outputs, False, True, None)([clips]) for r in b.to_pylist()]
        assert len(rows) == 1 and all(rows[0][o] is not None for o in outputs)
        return list(sizes)

    assert transforms(SERVING, ["zcr"]) == []
    assert transforms(SERVING, ["centroid"]) == [2048]
    assert transforms(TRAINING, ["features"]) == [1024]
    assert transforms(SERVING, ["features"]) == [1024, 2048]
