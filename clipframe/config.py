"""Constants and presets shared by the operators."""

from __future__ import annotations

from dataclasses import dataclass, field

# The four machine conditions, in sorted order (label id = position).
CLASSES = ("electrical_fault", "fluid_leak", "mechanical_fault", "normal_operation")

# Storage root of the audio lake: corpus/audio, corpus/fold{n} and uploads/{label}.
DEFAULT_ROOT = "file:/srv/audiolake"

# Largest clip admitted for scoring: 5 MiB.
MAX_CLIP_BYTES = 5 * 1024 * 1024

# Class whose training vectors get the spectral boost, and the boost factor.
BOOSTED_CLASS = "fluid_leak"
CLASS_BOOST = 1.33


@dataclass(frozen=True)
class FeaturePreset:
    """How a clip becomes a feature vector.

    seconds: audio kept from the start; n_samples: fixed length after
    padding (None keeps the cut length); pad: "zero" or "reflect";
    db_ref: "max" (clip maximum) or "one" (1.0).
    """

    name: str
    sample_rate: int = 16000
    seconds: float | None = 1.5
    n_samples: int | None = 64000
    pad: str = "zero"
    n_fft: int = 1024
    hop: int = 512
    n_mels: int = 64
    db_ref: str = "max"
    n_mfcc: int = 13
    spectral_fft: int = 2048
    mfcc_db_ref: str | None = None
    blocks: tuple = field(default=("log_mel", "mfcc", "centroid", "rolloff", "zcr"))
    embedding_dim: int = 768

    def frames(self, n: int | None = None) -> int:
        n = self.n_samples if n is None else n
        return 1 + n // self.hop


SERVING = FeaturePreset(name="serving_features")
TRAINING = FeaturePreset(
    name="training_features", seconds=4.0, pad="reflect", db_ref="one",
    blocks=("log_mel", "mfcc", "embedding"),
)
EXPLORATION = FeaturePreset(
    name="exploration_features", sample_rate=22050, seconds=None, n_samples=None,
    n_fft=2048, hop=512, n_mels=128, mfcc_db_ref="one",
)
PREVIEW = FeaturePreset(
    name="preview_spectrogram", seconds=2.0, n_samples=None, n_fft=256, hop=128,
    n_mels=24, blocks=("log_mel",),
)

PRESETS = {p.name: p for p in (SERVING, TRAINING, EXPLORATION, PREVIEW)}


@dataclass(frozen=True)
class TrainConfig:
    """Training settings; the defaults are the production recipe."""

    epochs: int = 100
    batch_size: int = 32
    lr: float = 3e-4
    weight_decay: float = 2.5e-4
    clip_norm: float = 0.9
    dropout: float = 0.5
    label_smoothing: float = 0.1
    augment_prob: float = 0.6
    mixup_alpha: float = 0.2
    noise_sigma: float = 0.03
    plateau_patience: int = 5
    plateau_factor: float = 0.5
    plateau_threshold: float = 1e-4
    stop_patience: int = 12
    boosted_class: str = BOOSTED_CLASS
    class_boost: float = CLASS_BOOST
    hidden: tuple = (1024, 512, 256, 128)
    batch_norm: bool = False
    shard_rows: int = 4_096
    seed: int = 42
