"""Defaults of the fraud loop, kept in one place so jobs and tests agree on them."""

from __future__ import annotations

from dataclasses import dataclass

# Feature-store key of the five-minute count of one key type: prefix, key type, suffix.
FEATURE_KEY_PREFIX = "feature_store:tipo_chave:"
FEATURE_KEY_SUFFIX = ":qtd_5min"

# Decision literals: actions and reasons written into decision records.
ACTION_BLOCKED = "BLOCKED"
ACTION_APPROVED = "APPROVED"
REASON_VELOCITY = "high_recent_frequency"
REASON_MODEL = "base_model"

# Model inputs in the order the model expects them, and the label.
MODEL_FEATURES = ("amount", "txn_hour", "origin_score", "key_type")
MODEL_LABEL = "is_fraud"
MODEL_NAME = "fraud_rf_prod"

# Fields an ingest message must carry to be archived.
INGEST_REQUIRED = ("amount", "event_time", "key_type")


@dataclass(frozen=True)
class VelocityProfile:
    """Timing of the velocity feature: tumbling window, publish trigger and cache expiry, in seconds."""

    window_seconds: int = 300
    trigger_seconds: int = 30
    ttl_seconds: int = 360
    threshold: int = 10

    def __post_init__(self) -> None:
        if self.window_seconds % self.trigger_seconds:
            raise ValueError("the window must be a whole number of triggers")
        if min(self.window_seconds, self.trigger_seconds, self.ttl_seconds) <= 0:
            raise ValueError("durations must be positive")

    def scaled(self, factor: int) -> "VelocityProfile":
        """The same profile with every duration multiplied by ``factor``; the threshold is kept."""
        return VelocityProfile(
            self.window_seconds * factor,
            self.trigger_seconds * factor,
            self.ttl_seconds * factor,
            self.threshold,
        )


DEFAULT_PROFILE = VelocityProfile()
# Sparse test traffic rarely exceeds ten payments per five minutes; stretching every duration by 72
# makes both outcomes of the override common without changing its logic.
SCALED_PROFILE = DEFAULT_PROFILE.scaled(72)


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings of the nightly training job."""

    num_trees: int = 50
    max_depth: int = 10
    seed: int = 42
    train_fraction: float = 0.7
    split_seed: int = 42


DEFAULT_FOREST = ForestParams()

# Lateness allowance of the ingest job's count branch.
WATERMARK_DELAY = "1 minute"
LATE_AFTER_SECONDS = 60
