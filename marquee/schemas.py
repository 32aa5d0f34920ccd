"""Schemas of the movie catalogue: landed records, staging, warehouse star and audit log.

The staging layout is one column per leaf of a landed record, named by the leaf's path joined
with ``_`` (list positions counted from 0). The warehouse is a star: one fact row per title,
genre, release country and director, with hashed lookup dimensions and a details dimension.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields.items()])


# One landed title record, as the catalogue API sends it. Only the fields the pipeline uses
# are declared; a reader with this schema prunes everything else (plot text, images) at the scan.
RECORD_SCHEMA = _struct(
    id=S,
    titleText=_struct(text=S),
    titleType=_struct(id=S, text=S),
    certificate=_struct(rating=S),
    releaseDate=_struct(year=L, month=L, day=L, country=_struct(id=S, text=S)),
    runtime=_struct(seconds=L),
    ratingsSummary=_struct(aggregateRating=D, voteCount=L),
    genres=_struct(genres=T.ArrayType(_struct(text=S, id=S))),
    directors=T.ArrayType(
        _struct(credits=T.ArrayType(_struct(name=_struct(id=S, nameText=_struct(text=S)))))
    ),
    productionBudget=_struct(budget=_struct(amount=D, currency=S)),
    worldwideGross=_struct(total=_struct(amount=D, currency=S)),
)

# How many list positions staging keeps for each list in a record.
RECORD_LIST_WIDTHS = {"genres.genres": 8, "directors": 1, "directors.credits": 2}

GENRE_SLOTS = 8  # genre columns staged per title
USED_GENRE_SLOTS = 7  # genre columns that reach the warehouse

# Flattened leaf columns of a staged record, in staging order.
STAGED_LEAVES: list[tuple[str, T.DataType]] = [
    ("id", S),
    ("titleText_text", S),
    ("titleType_id", S),
    ("titleType_text", S),
    ("certificate_rating", S),
    ("releaseDate_year", L),
    ("releaseDate_month", L),
    ("releaseDate_day", L),
    ("releaseDate_country_id", S),
    ("releaseDate_country_text", S),
    ("runtime_seconds", L),
    ("ratingsSummary_aggregateRating", D),
    ("ratingsSummary_voteCount", L),
    *[(f"genres_genres_{i}_text", S) for i in range(GENRE_SLOTS)],
    ("directors_0_credits_0_name_id", S),
    ("directors_0_credits_0_name_nameText_text", S),
    ("directors_0_credits_1_name_nameText_text", S),
    ("productionBudget_budget_amount", D),
    ("productionBudget_budget_currency", S),
    ("worldwideGross_total_amount", D),
    ("worldwideGross_total_currency", S),
]
STAGED_LEAF_NAMES = [name for name, _ in STAGED_LEAVES]
STAGING_LINEAGE: list[tuple[str, T.DataType]] = [("run_id", S), ("created_at", TS), ("src_pos", L)]
STAGING_SCHEMA = _struct(**dict(STAGED_LEAVES + STAGING_LINEAGE))
STAGING_COLUMNS = STAGING_SCHEMA.fieldNames()


def genre_slot(i: int) -> str:
    return f"genres_genres_{i}_text"

CLEAN_SCHEMA = _struct(
    run_id=S,
    created_at=TS,
    imdb_code=S,
    title=S,
    type=S,
    certificate_rating=S,
    release_year=L,
    release_month=L,
    release_day=L,
    country=S,
    runtime=L,
    rating=D,
    votecount=L,
    director=S,
    productionBudget_amount=D,
    productionBudget_currency=S,
    worldwideGross_amount=D,
    worldwideGross_currency=S,
    genre=S,
)
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()

FACT_SCHEMA = _struct(
    run_id=S,
    created_at=TS,
    imdb_code=S,
    release_year=L,
    release_month=L,
    release_day=L,
    runtime=L,
    rating=D,
    votecount=L,
    productionBudget_amount=D,
    worldwideGross_amount=D,
    genre_id=S,
    country_id=S,
    director_id=S,
    row_id=S,
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()
FACT_KEY = ["imdb_code", "country_id", "director_id", "genre_id"]
FACT_LINEAGE = ["run_id", "created_at", "row_id"]
FACT_MEASURES = [c for c in FACT_COLUMNS if c not in FACT_KEY and c not in FACT_LINEAGE]

# Lookup dimensions: name -> (text column, id column). The id is a hash of the text.
LOOKUP_DIMS = {
    "genre": ("genre", "genre_id"),
    "country": ("country", "country_id"),
    "director": ("director", "director_id"),
}
DETAILS_COLUMNS = ["imdb_code", "title", "type", "certificate_rating"]
DETAILS_SCHEMA = _struct(imdb_code=S, title=S, type=S, certificate_rating=S)


def lookup_dim_schema(dimension: str) -> T.StructType:
    text, ident = LOOKUP_DIMS[dimension]
    return _struct(**{text: S, ident: S})


LOG_SCHEMA = _struct(
    run_id=S,
    stage=S,
    status=S,
    count_rows=L,
    error_msg=S,
    timestamp=TS,
    duration_seconds=D,
)

# Warehouse table names, in load order.
WAREHOUSE_TABLES = ["dim_genre", "dim_director", "dim_country", "dim_details", "fact_movie"]

TABLE_SCHEMAS = {
    "dim_genre": lookup_dim_schema("genre"),
    "dim_country": lookup_dim_schema("country"),
    "dim_director": lookup_dim_schema("director"),
    "dim_details": DETAILS_SCHEMA,
    "fact_movie": FACT_SCHEMA,
    "etl_log": LOG_SCHEMA,
    "staged_titles": STAGING_SCHEMA,
}
