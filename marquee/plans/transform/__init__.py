"""Cleaning the newest staged batch and building its star (dimensions and fact rows)."""

from marquee.plans.transform.jobs import (
    batch_fill_values,
    build_details_dim,
    build_director_dim_sha256,
    build_lookup_dims,
    clean_batch,
    forward_fill_dates,
    transform_batch,
    unpivot_genres,
)

__all__ = [
    "batch_fill_values",
    "build_details_dim",
    "build_director_dim_sha256",
    "build_lookup_dims",
    "clean_batch",
    "forward_fill_dates",
    "transform_batch",
    "unpivot_genres",
]
