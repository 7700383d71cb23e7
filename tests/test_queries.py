"""Audio and report queries checked against brute-force statements of their formulas.

The clip listing is built here from hand-made WAV bytes, with odd rows: an empty
file, junk after RIFF, an unsupported format, a header with no frame, an upper-case
extension, a non-WAV name, stereo, 8-bit, a clip at another rate and silence.
"""

import json
import math
import struct

import numpy as np
import pytest
from table_checks import data_dir
from test_audio import wav_bytes
from clipframe.operators import features as fx
from clipframe.plans import audio as job
from clipframe.plans import reports

RATE = 16000


def _tone(seconds, rate, freqs, seed, channels=1):
    t = np.arange(int(seconds * rate)) / rate
    rng = np.random.default_rng(seed)
    x = sum(0.3 * np.sin(2 * np.pi * f * t) for f in freqs) + 0.02 * rng.standard_normal(len(t))
    return np.clip(np.stack([x * (1 - 0.2 * c) for c in range(channels)], axis=1), -1, 1)


def _listing():
    good = wav_bytes(_tone(0.1, RATE, [300], 1), RATE, 16)
    # Made-up files: valid clips of several shapes and rates, and corrupt or empty ones.
    rows = [
        ("file:/lake/a/tone.wav", wav_bytes(_tone(1.0, RATE, [440, 2000], 2), RATE, 16)),
        ("file:/lake/a/long_stereo.WAV", wav_bytes(_tone(2.0, RATE, [1000], 3, channels=2), RATE, 16)),
        ("file:/lake/a/eight_bit.wav", wav_bytes(_tone(0.5, RATE, [150], 4), RATE, 8)),
        ("file:/lake/a/silence.wav", wav_bytes(np.zeros((8000, 1)), RATE, 16)),
        ("file:/lake/b/cd_rate.wav", wav_bytes(_tone(1.2, 44100, [1000], 5), 44100, 16)),
        ("file:/lake/b/empty.wav", b""),
        ("file:/lake/b/junk.wav", b"RIFF\x10\x00\x00\x00junkjunkjunk"),
        ("file:/lake/b/adpcm.wav", wav_bytes(np.zeros((10, 1)), RATE, 16, tag=2)),
        ("file:/lake/b/header_only.wav", good[:44]),
        ("file:/lake/b/notes.txt", b"not audio"),
    ]
    return [(p, len(c), c) for p, c in rows]


@pytest.fixture(scope="module")
def listing(spark):
    return spark.createDataFrame(_listing(), "path string, length long, content binary")


def _decoded(path):
    from clipframe.kernels.wav import decode

    return decode(dict((p, c) for p, _, c in _listing())[path])


def _fitted(path, seconds=1.5, n=64000):
    x = _decoded(path).samples.astype(np.float64)[: int(seconds * RATE)]
    return np.concatenate([x, np.zeros(max(0, n - len(x)))])[:n]


def _frames(x, n_fft, hop, edge=False):
    half = n_fft // 2
    left = [x[0]] * half if edge else [0.0] * half
    right = [x[-1]] * half if edge else [0.0] * half
    padded = np.array(left + list(x) + right)
    return np.array([padded[t * hop:t * hop + n_fft] for t in range(1 + len(x) // hop)])


def _magnitude(x, n_fft, hop):
    n = np.arange(n_fft)
    k = np.arange(n_fft // 2 + 1)
    dft = np.exp(-2j * np.pi * np.outer(k, n) / n_fft)
    window = 0.5 - 0.5 * np.cos(2 * np.pi * n / n_fft)
    return np.abs(dft @ (_frames(x, n_fft, hop) * window).T)


def _mel_of_hz(f):
    return 3 * f / 200 if f < 1000 else 15 + 27 * math.log(f / 1000) / math.log(6.4)


def _hz_of_mel(m):
    return 200 * m / 3 if m < 15 else 1000 * math.exp((m - 15) * math.log(6.4) / 27)


def _mel_filters(rate, n_fft, n_mels):
    top = _mel_of_hz(rate / 2)
    edges = [_hz_of_mel(top * i / (n_mels + 1)) for i in range(n_mels + 2)]
    w = np.zeros((n_mels, n_fft // 2 + 1))
    for b in range(n_mels):
        for k in range(n_fft // 2 + 1):
            f = k * rate / n_fft
            rise = (f - edges[b]) / (edges[b + 1] - edges[b])
            fall = (edges[b + 2] - f) / (edges[b + 2] - edges[b + 1])
            w[b, k] = max(0.0, min(rise, fall)) * 2 / (edges[b + 2] - edges[b])
    return w


def _mel(path):
    return _mel_filters(RATE, 1024, 64) @ _magnitude(_fitted(path), 1024, 512) ** 2


def _db(s, ref):
    r = s.max() if ref == "max" else 1.0
    db = 10 * np.log10(np.maximum(s, 1e-10)) - 10 * np.log10(max(r, 1e-10))
    return np.maximum(db, db.max() - 80)


NATIVE = ["file:/lake/a/tone.wav", "file:/lake/a/long_stereo.WAV", "file:/lake/a/eight_bit.wav",
          "file:/lake/a/silence.wav"]


def test_mel_spectrogram_matches_direct_dft(listing):
    got = {r["path"]: np.array(r["mel"], dtype=np.float64) for r in fx.mel_spectrogram(listing).collect()}
    assert sorted(got) == sorted(NATIVE)
    for p in NATIVE:
        exp = _mel(p)
        assert got[p].shape == (64, 126)
        np.testing.assert_allclose(got[p], exp, rtol=1e-3, atol=1e-6 * max(1.0, exp.max()))


@pytest.mark.parametrize("ref", ["max", "one"])
def test_log_mel_and_mfcc_match_formulas(listing, ref):
    logs = {r["path"]: np.array(r["log_mel"], dtype=np.float64) for r in fx.log_mel_spectrogram(listing, ref).collect()}
    mfccs = {r["path"]: np.array(r["mfcc"], dtype=np.float64) for r in fx.mfcc(listing, ref).collect()}
    for p in NATIVE:
        exp = _db(_mel(p), ref)
        np.testing.assert_allclose(logs[p], exp, atol=2e-2)
        m = 64
        coef = np.array([[(math.sqrt(1 / m) if k == 0 else math.sqrt(2 / m)) * math.cos(math.pi * k * (2 * j + 1) / (2 * m))
                          for j in range(m)] for k in range(13)])
        np.testing.assert_allclose(mfccs[p], coef @ exp, atol=5e-2)
    silent = logs["file:/lake/a/silence.wav"]
    assert np.all(silent == (0.0 if ref == "max" else -100.0))


def test_spectral_rolloff_matches_running_sum(listing):
    got = {r["path"]: np.array(r["rolloff"], dtype=np.float64) for r in fx.spectral_rolloff(listing).collect()}
    for p in NATIVE:
        mag = _magnitude(_fitted(p), 2048, 512)
        exp = []
        for f in range(mag.shape[1]):
            total = mag[:, f].sum()
            if total <= 0:
                exp.append(0.0)
                continue
            run = np.cumsum(mag[:, f])
            exp.append(int(np.argmax(run >= 0.85 * total)) * RATE / 2048)
        exp = np.array(exp)
        # Float32 rounding may move a frame that sits exactly on a bin edge by one bin.
        assert np.mean(got[p] == exp) > 0.98 and np.all(np.abs(got[p] - exp) <= RATE / 2048 + 1e-6)


def test_preview_exploration_and_training_shapes(listing):
    prev = {r["path"]: r for r in fx.preview_spectrogram(listing).collect()}
    assert len(prev["file:/lake/a/long_stereo.WAV"]["preview"]) == 24
    assert prev["file:/lake/a/long_stereo.WAV"]["frames"] == 1 + 32000 // 128
    assert prev["file:/lake/a/tone.wav"]["frames"] == 1 + 16000 // 128
    expl = {r["path"]: r for r in fx.exploration_features(listing).collect()}
    n22 = -(-16000 * 22050 // 16000)
    assert expl["file:/lake/a/tone.wav"]["frames"] == 1 + n22 // 512
    assert len(expl["file:/lake/a/tone.wav"]["features"]) == (128 + 13 + 3) * (1 + n22 // 512)
    train = {r["path"]: r for r in fx.training_features(listing).collect()}
    ok = train["file:/lake/a/tone.wav"]
    assert len(ok["features"]) == 10470 and ok["embedding_ok"] is False and all(v == 0 for v in ok["features"][-768:])
    assert train["file:/lake/b/junk.wav"]["features"] is None and train["file:/lake/b/junk.wav"]["error"]


def test_embed_clips_averages_the_encoder_over_time(listing):
    def factory():
        import numpy as np

        # A made-up encoder: three time steps whose average is 0..767 plus the clip's first sample.
        def encode(x):
            base = np.arange(768.0) + float(x[0])
            return np.stack([base - 1.0, base, base + 1.0])

        return encode

    def broken():
        def encode(x):
            raise RuntimeError("encoder failed")

        return encode

    got = {r["path"]: r for r in fx.embed_clips(listing, factory).collect()}
    for p in NATIVE:
        first = float(_decoded(p).samples[0])
        assert got[p]["embedding_ok"] is True
        np.testing.assert_allclose(got[p]["embedding"], np.arange(768.0) + first, atol=1e-3)
    failed = fx.embed_clips(listing, broken).collect()
    assert failed and all(r["embedding_ok"] is False and not any(r["embedding"]) for r in failed)


def test_mfcc_trends_is_the_mean_of_clip_mfcc(spark):
    from clipframe.plans.curation import manifest

    folder = data_dir("sf0.01")
    labels = {r["source_path"]: r["label"] for r in manifest(spark, folder).collect()}
    sums, clips = {}, {}
    for r in job.mfcc(spark, folder).collect():
        if r["path"] not in labels:
            continue
        lab = labels[r["path"]]
        m = np.array(r["mfcc"], dtype=np.float64)
        sums[lab] = sums.get(lab, 0) + m.mean(axis=1)
        clips[lab] = clips.get(lab, 0) + 1
    got = {(r["label"], r["coefficient"]): r for r in job.mfcc_trends(spark, folder).collect()}
    assert len(got) == 13 * len(sums)
    for lab, s in sums.items():
        for k in range(13):
            assert got[(lab, k)]["clips"] == clips[lab]
            assert got[(lab, k)]["mean"] == pytest.approx(s[k] / clips[lab], abs=1e-4)


def test_report_json_round_trip(spark, folder):
    from clipframe.operators.history import dedupe_history

    docs = [json.loads(r["json"]) for r in reports.report_json(spark, folder).collect()]
    hist = dedupe_history(spark.read.parquet(f"{folder}/epoch_history.parquet"))
    runs = {r["run_id"]: r["n"] for r in hist.groupBy("run_id").count().withColumnRenamed("count", "n").collect()}
    assert {d["run_id"] for d in docs} == set(runs)
    for d in docs:
        assert len(d["history"]) == runs[d["run_id"]]
        assert isinstance(d["timestamp"], (int, float))
        best = max(d["history"], key=lambda h: (h["val_f1"], -h["epoch"]))
        assert d["best_epoch"] == best["epoch"]
