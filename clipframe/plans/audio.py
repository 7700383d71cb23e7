"""Audio jobs over an audio-lake folder: decoding, properties and spectral features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipframe.functions.partitioning import keep_listed
from clipframe.operators import audio as au
from clipframe.operators import features as fx
from clipframe.plans.curation import manifest
from clipframe.session import work_dir
from clipframe.sources.tables import Tables


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).clip_files


def decode_clips(spark: SparkSession, folder: str) -> DataFrame:
    return au.decode_clips(_files(spark, folder))


def flag_bad_clips(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bad files with their reasons, kept in a quarantine folder (a fresh one below the checkpoint folder
    unless ``out`` is given) and read back from it."""
    bad = au.flag_bad_clips(_files(spark, folder))
    out = out or work_dir(spark, "bad-clips")
    bad.write.mode("overwrite").parquet(f"{out}/bad_clips")
    return spark.read.parquet(f"{out}/bad_clips")


def clip_properties(spark: SparkSession, folder: str) -> DataFrame:
    return au.clip_properties(_files(spark, folder))


def audio_format_census(spark: SparkSession, folder: str) -> DataFrame:
    return au.audio_format_census(_files(spark, folder))


def admit_clips_by_size(spark: SparkSession, folder: str) -> DataFrame:
    return au.admit_clips_by_size(_files(spark, folder))


def resample_clips(spark: SparkSession, folder: str, target: int = 16000) -> DataFrame:
    return au.resample_clips(au.decode_clips(_files(spark, folder)), target)


def fit_clip_length(spark: SparkSession, folder: str, seconds: float = 1.5, n: int = 64000, mode: str = "zero") -> DataFrame:
    return au.fit_clip_length(au.decoded_at(_files(spark, folder)), seconds, n, mode)


def preview_waveform(spark: SparkSession, folder: str) -> DataFrame:
    return au.preview_waveform(au.decoded_at(_files(spark, folder)))


def encode_clips(spark: SparkSession, folder: str) -> DataFrame:
    return au.encode_clips(au.decode_clips(_files(spark, folder)))


def mel_spectrogram(spark: SparkSession, folder: str) -> DataFrame:
    return fx.mel_spectrogram(_files(spark, folder))


def log_mel_spectrogram(spark: SparkSession, folder: str, ref: str = "max") -> DataFrame:
    return fx.log_mel_spectrogram(_files(spark, folder), ref)


def mfcc(spark: SparkSession, folder: str, ref: str = "max") -> DataFrame:
    return fx.mfcc(_files(spark, folder), ref)


def spectral_centroid(spark: SparkSession, folder: str) -> DataFrame:
    return fx.spectral_centroid(_files(spark, folder))


def spectral_rolloff(spark: SparkSession, folder: str) -> DataFrame:
    return fx.spectral_rolloff(_files(spark, folder))


def zero_crossing_rate(spark: SparkSession, folder: str) -> DataFrame:
    return fx.zero_crossing_rate(_files(spark, folder))


def serving_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Serving vectors saved with their preset name in a feature store (a fresh one below the checkpoint
    folder unless ``out`` is given) and read back from it, so the clips are decoded once. Files whose
    listed version is stored already are not decoded again."""
    from clipframe.sources.feature_store import load_features, missing_from_store, save_features

    files = _files(spark, folder)
    out = out or work_dir(spark, "feature-store")
    stored = load_features(spark, out, "serving_features")
    if stored is not None:
        files = keep_listed(files, missing_from_store(files, stored))
    feats = fx.serving_features(files, carry=("modification_time",))
    if stored is not None:
        feats = feats.join(stored.select("path", "modification_time"), ["path", "modification_time"], "left_anti")
    save_features(feats, out, "serving_features")
    return load_features(spark, out, "serving_features").select("path", "features", "error")


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    return fx.training_features(_files(spark, folder))


def embed_clips(spark: SparkSession, folder: str) -> DataFrame:
    return fx.embed_clips(_files(spark, folder))


def exploration_features(spark: SparkSession, folder: str) -> DataFrame:
    return fx.exploration_features(_files(spark, folder))


def preview_spectrogram(spark: SparkSession, folder: str) -> DataFrame:
    return fx.preview_spectrogram(_files(spark, folder))


def frame_series(spark: SparkSession, folder: str) -> DataFrame:
    return fx.frame_series(_files(spark, folder))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    return fx.feature_profile(fx.serving_features(_files(spark, folder)))


def mfcc_trends(spark: SparkSession, folder: str) -> DataFrame:
    return fx.mfcc_trends(manifest(spark, folder), _files(spark, folder))
