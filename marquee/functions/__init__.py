"""Column expressions of the movie domain: surrogate keys, classes, filters and labels."""

from marquee.functions.keys import hash_key, md5_hex, row_id, sha256_hex
from marquee.functions.movie import (
    AGE_BANDS,
    age_band,
    age_genres,
    anniversary_flag,
    duration_class,
    exact_mean,
    exact_sum,
    format_fixed,
    genre_match,
    round_half_up,
    runtime_minutes,
    scale_millions,
)

__all__ = [
    "AGE_BANDS",
    "age_band",
    "age_genres",
    "anniversary_flag",
    "duration_class",
    "exact_mean",
    "exact_sum",
    "format_fixed",
    "genre_match",
    "hash_key",
    "md5_hex",
    "round_half_up",
    "row_id",
    "runtime_minutes",
    "scale_millions",
    "sha256_hex",
]
