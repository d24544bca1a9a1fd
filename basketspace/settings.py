"""Job settings and their defaults."""

from __future__ import annotations

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

# The behavioural features of a customer profile, in vector order.
DEFAULT_FEATURES = (
    "total_orders",
    "avg_basket_size",
    "reorder_rate",
    "avg_days_between_orders",
    "organic_ratio",
    "produce_flag",
    "dairy_flag",
    "snack_flag",
    "frozen_flag",
    "unique_products_count",
)
FEATURES = (*DEFAULT_FEATURES, "category_spread")

# Supported vector spaces: behavioural features or purchased products.
SPACES = ("profile", "purchase")

# The distance metrics that can be recommended.
METRICS = ("euclidean", "manhattan", "cosine", "jaccard", "mahalanobis")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds on the dataset statistics used to recommend a distance metric."""

    sparsity: float = 0.95
    scale_variance: float = 10.0
    correlation: float = 0.6
    binary_ratio: float = 0.4


@dataclass(frozen=True)
class TsneSettings:
    """Hyperparameters for t-SNE."""

    perplexity: float = 30.0
    iterations: int = 1000
    learning_rate: float = 200.0

    def __post_init__(self) -> None:
        _require_positive(self, "perplexity", "iterations", "learning_rate")


@dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs; each job reads only the ones it needs.

    Tables are published under ``output_dir``. If it is unset, each run gets a new directory under
    the cluster's shared checkpoint directory. If ``basket_lines`` points to a published basket
    lines table, both vector spaces are built from it instead of the shop's source tables.
    """

    output_dir: str | None = None
    seed: int = 42
    basket_lines: str | None = None

    sample_size: int = 50_000
    trial_sample_sizes: tuple[int, ...] = (50, 500, 5_000, 50_000)
    trial_seed_count: int = 5
    rate_tolerance: float = 0.02
    min_departments: int = 21

    space: str = "profile"
    features: tuple[str, ...] = DEFAULT_FEATURES
    common_product_percent: float = 1.0
    thresholds: Thresholds = field(default_factory=Thresholds)

    metrics: tuple[str, ...] = METRICS
    regularize: bool = True
    regularization: float = 1e-5
    lookalike_similarity: float = 0.5
    lookalike_min_products: int = 10

    clusters: int = 6
    tsne: TsneSettings = field(default_factory=TsneSettings)
    extract_size: int = 5_000

    files_per_batch: int = 1_000

    def __post_init__(self) -> None:
        _require_choice("space", (self.space,), SPACES)
        _require_choice("features", self.features, FEATURES)
        _require_choice("metrics", self.metrics, METRICS)
        _require_positive(
            self,
            "sample_size",
            "trial_seed_count",
            "common_product_percent",
            "regularization",
            "lookalike_min_products",
            "clusters",
            "extract_size",
            "files_per_batch",
        )
        if not 0 < self.lookalike_similarity <= 1:
            raise ValueError("lookalike_similarity must be above 0 and at most 1")

    @property
    def ridge(self) -> float:
        """The ridge term added to the diagonal of a covariance matrix before inversion."""
        return self.regularization if self.regularize else 0.0

    @property
    def trial_seeds(self) -> tuple[int, ...]:
        """The seeds that the stability reports compare, starting with ``seed``."""
        return tuple(range(self.seed, self.seed + self.trial_seed_count))

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a mapping, with ``thresholds`` and ``tsne`` as nested mappings."""
        kwargs = {
            name: tuple(v) if isinstance(v, list) else v for name, v in config.items()
        }
        kwargs["thresholds"] = Thresholds(**config.get("thresholds", {}))
        kwargs["tsne"] = TsneSettings(**config.get("tsne", {}))
        return cls(**kwargs)

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        return cls.from_mapping(tomllib.loads(Path(path).read_text(encoding="utf-8")))


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        if getattr(settings, name) <= 0:
            raise ValueError(f"{name} must be positive")


def _require_choice(name: str, values: tuple[str, ...], allowed: Iterable[str]) -> None:
    unknown = sorted(set(values) - set(allowed))
    if unknown:
        raise ValueError(f"unknown {name}: {', '.join(unknown)}")
    if not values or len(set(values)) < len(values):
        raise ValueError(f"{name} must not be empty or repeat a name")


DEFAULTS = Settings()
