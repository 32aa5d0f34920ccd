"""Model-based filling of missing ratings."""

from marquee.plans.modeling.ratings import (
    holdout_rmse,
    learned_rating_imputation,
    fit_rating_model,
    training_rows,
)

__all__ = ["holdout_rmse", "learned_rating_imputation", "fit_rating_model", "training_rows"]
