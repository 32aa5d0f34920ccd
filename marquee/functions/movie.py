"""Movie-domain column functions used by the dashboard queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_MOVIE_MAX_MINUTES = 100

# Genres recommended for each viewer age band: (highest age in the band, genres). The last band
# (no upper bound) covers everyone older than 50.
AGE_BANDS: list[tuple[int | None, list[str]]] = [
    (7, ["Animation"]),
    (12, ["Animation", "Comedy", "Fantasy", "Mystery"]),
    (20, ["Animation", "Comedy", "Fantasy", "Mystery", "Music", "Musical", "Sci-Fi", "Sport",
          "Thriller", "Action", "Adventure"]),
    (30, ["Comedy", "Fantasy", "Mystery", "Music", "Musical", "Sci-Fi", "Sport", "Thriller",
          "Action", "Adventure", "Romance", "Crime", "Horror", "Drama"]),
    (40, ["Adventure", "Action", "Sport", "Drama", "History", "Biography", "Family", "Crime"]),
    (50, ["History", "Biography", "Family", "Drama", "War", "Comedy"]),
    (None, ["War", "Biography", "Family"]),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age: int) -> int:
    """1-based index of the band an age falls in."""
    for i, (upper, _) in enumerate(AGE_BANDS, start=1):
        if upper is None or age <= upper:
            return i
    raise AssertionError("the last band is unbounded")


def age_genres(age: int | Column) -> Column:
    """The genre list for an age, as an array column; the age may be a literal or a column."""
    age_col = F.lit(age) if isinstance(age, int) else age
    expr = None
    for upper, genres in AGE_BANDS:
        arr = F.array(*[F.lit(g) for g in genres])
        if upper is None:
            return arr if expr is None else expr.otherwise(arr)
        cond = age_col <= F.lit(upper)
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    raise AssertionError("the last band is unbounded")


def genre_match(genres: Column, genre: Column | str) -> Column:
    """True when a row's genre text is exactly one of ``genres``."""
    return F.array_contains(genres, _col(genre))


def runtime_minutes(seconds: Column | str) -> Column:
    """Runtime in (fractional) minutes from seconds."""
    return _col(seconds) / F.lit(60.0)


def duration_class(runtime: Column | str) -> Column:
    """'Short Movie' up to 100 minutes, 'Long Movie' above, null for an unknown runtime."""
    r = _col(runtime)
    return F.when(r <= SHORT_MOVIE_MAX_MINUTES, "Short Movie").when(r > SHORT_MOVIE_MAX_MINUTES, "Long Movie")


def anniversary_flag(month: Column | str, day: Column | str,
                     as_of: dt.date | Column | None = None, days: int = 15) -> Column:
    """Release anniversary within ``days`` days from ``as_of``, inside the same month.

    The year is ignored, both ends are inclusive and the window never crosses into the next
    month. A null part gives false.
    """
    ref = F.current_date() if as_of is None else (F.lit(as_of) if isinstance(as_of, dt.date) else as_of)
    m, d = _col(month), _col(day)
    start = F.dayofmonth(ref)
    hit = (m == F.month(ref)) & (d >= start) & (d <= start + F.lit(days))
    return F.coalesce(hit, F.lit(False))


def round_half_up(x: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(_col(x), places)


def scale_millions(x: Column | str, places: int = 2) -> Column:
    """Divide by a million and round, halves away from zero."""
    return F.round(_col(x) / F.lit(1_000_000.0), places)


def format_fixed(x: Column | str, places: int) -> Column:
    """Round half away from zero and print with exactly ``places`` decimals, no separators.

    A null stays null (the formatter alone would print a truncated "null").
    """
    v = _col(x)
    return F.when(v.isNotNull(), F.format_string(f"%.{places}f", F.round(v, places)))


def exact_mean(x: Column | str) -> Column:
    """Mean of non-null values, summed in decimal so equal means compare equal.

    Double sums depend on the order rows arrive in; ranking on them can flip exact ties. The
    decimal sum is exact for the rating's magnitude and precision.
    """
    return F.avg(_col(x).cast("decimal(38,18)"))


def exact_sum(x: Column | str) -> Column:
    """Sum of non-null values in decimal, so that equal sums compare equal in any row order."""
    return F.sum(_col(x).cast("decimal(28,10)"))
