"""Boosted tree hyperparameters: the production settings and a lightweight preset for experiments."""

import math
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Penalties:
    """Regularization parameters: L2 and L1 penalties on leaf values, and the gain that a split must exceed."""

    l2: float = 6.0
    l1: float = 0.08
    min_gain: float = 1.4


# The tiny minimum gain only prevents floating-point error from splitting rows with equal residuals.
NO_PENALTIES = Penalties(l2=0.0, l1=0.0, min_gain=1e-9)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for ensemble size, subsampling and regularization. The defaults are the production settings.

    With ``trees_per_round`` above 1, that many trees are grown on the same residuals and share their Spark passes.
    This produces a different model, with similar accuracy as long as their learning rates sum to at most 0.1.
    """

    trees: int = 1800
    max_depth: int = 8
    learning_rate: float = 0.012
    row_share: float = 0.85
    feature_share: float = 0.8
    min_leaf_rows: int = 12
    max_bins: int = 256
    seed: int = 16
    penalties: Penalties | None = None
    trees_per_round: int = 1

    @classmethod
    def from_dict(cls, params: dict) -> "TreeSettings":
        """Build settings from the output of ``dataclasses.asdict``."""
        return cls(
            **{
                **params,
                "penalties": params["penalties"] and Penalties(**params["penalties"]),
            }
        )

    def lighter(self) -> "TreeSettings":
        """Return settings that train in seconds: far fewer, shallower trees, fewer bins and a higher learning rate."""
        return replace(
            self,
            trees=math.ceil(self.trees / 180),
            max_depth=math.ceil(self.max_depth / 2),
            learning_rate=min(1.0, round(self.learning_rate * 25, 6)),
            max_bins=max(2, self.max_bins // 4),
        )

    def penalized(self) -> "TreeSettings":
        """Return a copy with the production regularization penalties, unless penalties are already set."""
        return replace(self, penalties=self.penalties or Penalties())


FULL_SETTINGS = TreeSettings()
QUICK_SETTINGS = FULL_SETTINGS.lighter()
