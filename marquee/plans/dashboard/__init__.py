"""Dashboard queries over the warehouse star: headline numbers, breakdowns and recommendations.

Every query reads ``fact_movie`` and joins the dimensions it needs by id. Genre and country are
small fixed dimensions; ``dim_details`` and ``dim_director`` grow with the catalogue, so they
are joined by shuffle unless adaptive execution measures them small enough to broadcast.
"""

from marquee.plans.dashboard.breakdowns import (
    budget_vs_gross,
    country_summary,
    director_profile,
    duration_mix,
    filter_domain,
    genre_year_counts,
    kpi_by_genre,
    kpi_labels,
    kpi_panel,
    movies_per_year,
)
from marquee.plans.dashboard.rankings import (
    recommend_all_ages,
    recommend_anniversary,
    recommend_by_age,
    recommend_for_viewers,
    top_by_duration,
    top_by_genre,
    top_by_rating_sum,
    top_directors,
    top_directors_millions,
    top_in_genres,
    top_per_genre_all,
)
from marquee.plans.dashboard.similar import similar_titles
from marquee.plans.dashboard.views import movie_view, movie_view_related, movies_of_year

__all__ = [
    "budget_vs_gross",
    "country_summary",
    "director_profile",
    "duration_mix",
    "filter_domain",
    "genre_year_counts",
    "kpi_by_genre",
    "kpi_labels",
    "kpi_panel",
    "movie_view",
    "movie_view_related",
    "movies_of_year",
    "movies_per_year",
    "recommend_all_ages",
    "recommend_anniversary",
    "recommend_by_age",
    "recommend_for_viewers",
    "similar_titles",
    "top_by_duration",
    "top_by_genre",
    "top_by_rating_sum",
    "top_directors",
    "top_directors_millions",
    "top_in_genres",
    "top_per_genre_all",
]
