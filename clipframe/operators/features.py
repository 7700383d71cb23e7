"""Spectral features of stored clips: one fused Arrow kernel from WAV bytes to arrays.

Decoding, cutting, padding, the STFT and every block a preset asks for run in
one pass over each clip, so the FFT is shared between blocks and no
intermediate waveform is written between stages. Spark only sees path in,
arrays out; shapes per preset are documented in ``clipframe.config``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.config import EXPLORATION, PREVIEW, SERVING, TRAINING, FeaturePreset
from clipframe.functions.columns import is_wav
from clipframe.functions.partitioning import keep_listed, spread
from clipframe.session import ship_package

MATRIX = T.ArrayType(T.ArrayType(T.FloatType()))
VECTOR = T.ArrayType(T.FloatType())

OUTPUT_TYPES = {
    "mel": MATRIX,
    "log_mel": MATRIX,
    "mfcc": MATRIX,
    "centroid": VECTOR,
    "rolloff": VECTOR,
    "zcr": VECTOR,
    "features": VECTOR,
    "embedding": VECTOR,
    "embedding_ok": T.BooleanType(),
    "frames": T.IntegerType(),
    "error": T.StringType(),
}


def _kernel(preset: FeaturePreset, outputs: Sequence[str], native_only: bool, keep_errors: bool,
            encoder_factory: Callable | None, carry: Sequence[str] = ()):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        from clipframe.kernels import arrow as A
        from clipframe.kernels import dsp
        from clipframe.kernels.wav import decode

        encoder = None
        if encoder_factory is not None:
            try:
                encoder = encoder_factory()
            except Exception:
                encoder = None

        arrow_types = {
            "mel": pa.list_(pa.list_(pa.float32())), "log_mel": pa.list_(pa.list_(pa.float32())),
            "mfcc": pa.list_(pa.list_(pa.float32())), "centroid": pa.list_(pa.float32()),
            "rolloff": pa.list_(pa.float32()), "zcr": pa.list_(pa.float32()),
            "features": pa.list_(pa.float32()), "embedding": pa.list_(pa.float32()),
            "embedding_ok": pa.bool_(), "frames": pa.int32(), "error": pa.string(),
        }
        schema = None
        sr = preset.sample_rate
        # Only the blocks that leave the kernel, alone or inside the feature vector, are computed.
        needed = set(outputs) | (set(preset.blocks) if "features" in outputs else set())

        def embed(x):
            if encoder is None:
                return np.zeros(preset.embedding_dim), False
            try:
                e = np.asarray(encoder(x), dtype=np.float64)
                e = e.reshape(-1, e.shape[-1]).mean(axis=0)
                if e.shape != (preset.embedding_dim,) or not np.all(np.isfinite(e)):
                    return np.zeros(preset.embedding_dim), False
                return e, True
            except Exception:
                return np.zeros(preset.embedding_dim), False

        def one(content):
            d = decode(content)
            if d.reason is not None:
                return None, d.error
            x = d.samples.astype(np.float64)
            if d.sample_rate != sr:
                if native_only:
                    return "skip", None
                # Cut to the preset's duration at the native rate first, then resample what is kept.
                if preset.seconds is not None:
                    x = x[: int(preset.seconds * d.sample_rate)]
                x = dsp.resample(x, d.sample_rate, sr)
            x = dsp.fix_length(x, sr, preset.seconds, preset.n_samples, preset.pad)
            r = {"frames": preset.frames(len(x))}
            if needed & {"mel", "log_mel", "mfcc"}:
                r["mel"] = mel = dsp.mel_power(x, sr, preset.n_fft, preset.hop, preset.n_mels)
            if needed & {"log_mel", "mfcc"}:
                r["log_mel"] = log_mel = dsp.power_to_db(mel, preset.db_ref)
            if "mfcc" in needed:
                same_ref = preset.mfcc_db_ref in (None, preset.db_ref)
                r["mfcc"] = dsp.mfcc(log_mel if same_ref else dsp.power_to_db(mel, preset.mfcc_db_ref), preset.n_mfcc)
            if needed & {"centroid", "rolloff"}:
                r["centroid"], r["rolloff"] = dsp.centroid_rolloff(x, sr, preset.spectral_fft, preset.hop)
            if "zcr" in needed:
                r["zcr"] = dsp.zero_crossing_rate(x, preset.spectral_fft, preset.hop)
            if needed & {"embedding", "embedding_ok"}:
                r["embedding"], r["embedding_ok"] = embed(x)
            if "features" in outputs:
                r["features"] = np.concatenate([np.asarray(r[blk], dtype=np.float64).ravel() for blk in preset.blocks])
            return r, None

        for b in A.runs(batches):
            if schema is None:
                carried = [(c, b.schema.field(c).type) for c in carry]
                schema = pa.schema([("path", pa.string())] + carried + [(o, arrow_types[o]) for o in outputs])
            paths = b.column("path").to_pylist()
            contents = b.column("content").to_pylist()
            rows, kept, index = [], [], []
            for i, (p, c) in enumerate(zip(paths, contents)):
                r, err = one(c)
                if isinstance(r, str):
                    continue
                if r is None and not keep_errors:
                    continue
                rows.append((r, err))
                kept.append(p)
                index.append(i)
            if not kept:
                continue
            cols = {"path": kept}
            for c in carry:
                cols[c] = b.column(c).take(pa.array(index, type=pa.int64()))
            for o in outputs:
                vals = [None if r is None else r.get(o) for r, _ in rows]
                if o == "error":
                    cols[o] = [e for _, e in rows]
                elif arrow_types[o] == pa.list_(pa.list_(pa.float32())):
                    cols[o] = A.list_of_float_rows(vals)
                elif arrow_types[o] == pa.list_(pa.float32()):
                    cols[o] = A.list_of_floats(vals)
                elif o == "embedding_ok":
                    cols[o] = [None if v is None else bool(v) for v in vals]
                else:
                    cols[o] = [None if v is None else int(v) for v in vals]
            yield A.batch(cols, schema)

    return run


def clip_features(
    clip_files: DataFrame,
    preset: FeaturePreset,
    outputs: Sequence[str],
    native_only: bool = True,
    keep_errors: bool = False,
    encoder_factory: Callable | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Run the fused feature kernel over the WAV files of a listing.

    native_only keeps only clips already at the preset's rate (others are
    absent); otherwise they are resampled first. keep_errors emits one row
    with null arrays and the decode error for each undecodable file. Listing
    columns named in ``carry`` (such as ``modification_time``) pass through
    unchanged, after ``path``.
    """
    outputs = list(outputs)
    carry = list(carry)
    if keep_errors and "error" not in outputs:
        outputs.append("error")
    listed = clip_files.schema
    schema = T.StructType(
        [T.StructField("path", T.StringType())] + [listed[c] for c in carry]
        + [T.StructField(o, OUTPUT_TYPES[o]) for o in outputs]
    )
    files = spread(clip_files.where(is_wav("path")).select("path", *carry, "content"))
    return files.mapInArrow(_kernel(preset, outputs, native_only, keep_errors, encoder_factory, carry), schema)


def mel_spectrogram(clip_files: DataFrame) -> DataFrame:
    return clip_features(clip_files, SERVING, ["mel"])


def log_mel_spectrogram(clip_files: DataFrame, ref: str = "max") -> DataFrame:
    preset = SERVING if ref == "max" else _with(SERVING, db_ref="one")
    return clip_features(clip_files, preset, ["log_mel"])


def mfcc(clip_files: DataFrame, ref: str = "max") -> DataFrame:
    preset = SERVING if ref == "max" else _with(SERVING, db_ref="one")
    return clip_features(clip_files, preset, ["mfcc"])


def spectral_centroid(clip_files: DataFrame) -> DataFrame:
    return clip_features(clip_files, SERVING, ["centroid"])


def spectral_rolloff(clip_files: DataFrame) -> DataFrame:
    return clip_features(clip_files, SERVING, ["rolloff"])


def zero_crossing_rate(clip_files: DataFrame) -> DataFrame:
    return clip_features(clip_files, SERVING, ["zcr"])


def serving_features(clip_files: DataFrame, native_only: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """The 10,080-value serving vector per clip; undecodable clips keep a row with their error."""
    return clip_features(
        clip_files, SERVING, ["features", "error"], native_only=native_only, keep_errors=True, carry=carry
    )


def training_features(clip_files: DataFrame, encoder_factory: Callable | None = None) -> DataFrame:
    """The 10,470-value training vector (4 s mirror-padded, dB against 1.0, MFCC, encoder embedding)."""
    return clip_features(
        clip_files, TRAINING, ["features", "embedding_ok", "error"], native_only=False, keep_errors=True,
        encoder_factory=encoder_factory,
    )


def embed_clips(clip_files: DataFrame, encoder_factory: Callable | None = None) -> DataFrame:
    """Per clip, the time-averaged encoder output (768 values) and whether the encoder produced it."""
    return clip_features(
        clip_files, TRAINING, ["embedding", "embedding_ok"], native_only=False, encoder_factory=encoder_factory
    )


def exploration_features(clip_files: DataFrame) -> DataFrame:
    """Full-length 22,050 Hz recipe: 128-band log-mel, MFCC (dB vs 1.0), centroid, roll-off and ZCR."""
    return clip_features(clip_files, EXPLORATION, ["frames", "features"], native_only=False)


def preview_spectrogram(clip_files: DataFrame) -> DataFrame:
    """A 24-band log-mel of the first two seconds of 16 kHz clips."""
    out = clip_features(clip_files, PREVIEW, ["frames", "log_mel"])
    return out.select("path", "frames", F.col("log_mel").alias("preview"))


def frame_series(clip_files: DataFrame, hop: int = 512, rate: int = 16000) -> DataFrame:
    """One row per clip and frame with its time, centroid, roll-off and zero-crossing rate."""
    s = clip_features(clip_files, SERVING, ["centroid", "rolloff", "zcr"])
    z = s.select("path", F.posexplode(F.arrays_zip("centroid", "rolloff", "zcr")).alias("frame", "v"))
    return z.select(
        "path", F.col("frame").cast("int"), (F.col("frame") * hop / F.lit(float(rate))).alias("time_s"),
        F.col("v.centroid").cast("double").alias("centroid"), F.col("v.rolloff").cast("double").alias("rolloff"),
        F.col("v.zcr").cast("double").alias("zcr"),
    )


def mfcc_trends(manifest: DataFrame, clip_files: DataFrame) -> DataFrame:
    """Mean of each MFCC coefficient over all frames of all curated clips of a class.

    Every clip has the same frame count, so the mean of per-clip means is the mean over all frames.
    """
    # Only curated clips are decoded when their paths can be broadcast; the join below filters either way.
    m = mfcc(keep_listed(clip_files, manifest.select(F.col("source_path").alias("path"))))
    per_clip = m.select(
        "path",
        F.posexplode(F.transform("mfcc", lambda row: F.aggregate(row, F.lit(0.0), lambda a, v: a + v) / F.size(row))).alias(
            "coefficient", "clip_mean"
        ),
    )
    joined = manifest.select(F.col("source_path").alias("path"), "label").join(per_clip, "path")
    return joined.groupBy("label", F.col("coefficient").cast("int").alias("coefficient")).agg(
        F.avg("clip_mean").alias("mean"), F.count(F.lit(1)).alias("clips")
    )


def _profile_batches(bins: int):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        from clipframe.kernels import arrow as A

        schema = pa.schema([
            ("path", pa.string()), ("min_value", pa.float64()), ("max_value", pa.float64()),
            ("mean_value", pa.float64()), ("std_value", pa.float64()), ("hist", pa.list_(pa.int64())),
        ])
        for b in A.runs(batches):
            paths = b.column("path").to_pylist()
            feats = b.column("features")
            cols = {k: [] for k in schema.names}
            for i, p in enumerate(paths):
                v = feats[i].values.to_numpy(zero_copy_only=False).astype(np.float64)
                v = v[~np.isnan(v)]
                if len(v) == 0:
                    continue
                lo, hi = float(v.min()), float(v.max())
                a, z = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
                w = (z - a) / bins
                idx = np.minimum(np.floor((v - a) / w), bins - 1).astype(np.int64)
                cols["path"].append(p)
                cols["min_value"].append(lo)
                cols["max_value"].append(hi)
                cols["mean_value"].append(float(v.mean()))
                cols["std_value"].append(float(v.std()))
                cols["hist"].append(np.bincount(idx, minlength=bins).tolist())
            if cols["path"]:
                yield pa.RecordBatch.from_pydict(cols, schema=schema)

    return run


def feature_profile(features: DataFrame, bins: int = 50) -> DataFrame:
    """Per clip: range, mean, population deviation and a ``bins``-bin histogram of its feature values."""
    rows = features.where(F.col("features").isNotNull()).select("path", "features")
    ship_package(features.sparkSession)
    return rows.mapInArrow(
        _profile_batches(bins),
        "path string, min_value double, max_value double, mean_value double, std_value double, hist array<bigint>",
    )


def _with(preset: FeaturePreset, **changes) -> FeaturePreset:
    from dataclasses import replace

    return replace(preset, **changes)
