"""Schemas of the stored tables, written as DDL column lists."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def ddl(text: str) -> T.StructType:
    """``"a bigint, b string"`` as a StructType (flat columns only)."""
    fields = []
    for part in text.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ]))
    return T.StructType(fields)


RAW_MOVIES = ddl("movie_id bigint, title string, original_title string, release_date date, "
                 "original_language string, average_rating double, rating_count bigint, "
                 "popularity double, adult boolean, budget bigint, revenue bigint, runtime bigint, "
                 "loaded_at timestamp_ntz")
RAW_PEOPLE = ddl("person_id bigint, person_name string, known_for_department string, gender bigint, "
                 "popularity double, profile_path string, loaded_at timestamp_ntz")
RAW_MOVIE_CREDITS = ddl("credit_id string, movie_id bigint, person_id bigint, credit_type string, "
                        "character_name string, department string, job string, cast_order bigint, "
                        "loaded_at timestamp_ntz")
# Credit rows keep their order inside the load so that a repeated credit id resolves
# to the last entry.
CREDIT_ROWS = ddl("credit_id string, movie_id bigint, person_id bigint, credit_type string, "
                  "character_name string, department string, job string, cast_order bigint, "
                  "loaded_at timestamp_ntz, section_order int, entry_pos int")
# Parsed cast and crew entries of chosen credits bodies, staged once per load.
CREDIT_ENTRIES = ddl("movie_id bigint, section string, section_order int, entry_pos int, "
                     "person_id bigint, name string, known_for_department string, gender bigint, "
                     "popularity double, profile_path string, credit_id string, character string, "
                     "cast_order bigint, department string, job string, loaded_at timestamp_ntz")
RAW_MOVIE_GENRES = ddl("movie_id bigint, genre_id bigint, loaded_at timestamp_ntz")
RAW_GENRES = ddl("genre_id bigint, genre_name string, loaded_at timestamp_ntz")

STG_MOVIES = ddl("movie_id bigint, title string, original_title string, release_date date, "
                 "original_language string, average_rating double, rating_count bigint, "
                 "popularity double, adult boolean, loaded_at timestamp_ntz")
STG_PEOPLE = RAW_PEOPLE
MOVIES_SNAPSHOT = ddl("movie_id bigint, title string, original_title string, release_date date, "
                      "original_language string, average_rating double, rating_count bigint, "
                      "popularity double, adult boolean, loaded_at timestamp_ntz, "
                      "valid_from timestamp_ntz, valid_to timestamp_ntz")
PEOPLE_SNAPSHOT = ddl("person_id bigint, person_name string, known_for_department string, "
                      "gender bigint, popularity double, profile_path string, loaded_at timestamp_ntz, "
                      "valid_from timestamp_ntz, valid_to timestamp_ntz")
DIM_MOVIES = ddl("movie_id bigint, title string, original_title string, release_date date, "
                 "original_language string, adult boolean, popularity double, average_rating double, "
                 "rating_count bigint, first_popularity double, first_average_rating double, "
                 "first_rating_count bigint, previous_popularity double, previous_average_rating double, "
                 "previous_rating_count bigint, popularity_change_since_first double, "
                 "average_rating_change_since_first double, rating_count_change_since_first bigint, "
                 "popularity_change_since_last double, average_rating_change_since_last double, "
                 "rating_count_change_since_last bigint, loaded_at timestamp_ntz")
DIM_PEOPLE = ddl("person_id bigint, person_name string, known_for_department string, gender bigint, "
                 "popularity double, first_popularity double, previous_popularity double, "
                 "popularity_change_since_first double, popularity_change_since_last double, "
                 "loaded_at timestamp_ntz")
REF_GENRES = RAW_GENRES
BRIDGE_MOVIE_GENRES = RAW_MOVIE_GENRES
BRIDGE_MOVIE_CREDITS = RAW_MOVIE_CREDITS
CHECK_RESULTS = ddl("table_name string, column_name string, check_name string, failures bigint, "
                    "passed boolean")
CREDIT_KEY_PROBLEMS = ddl("loaded_at timestamp_ntz, credit_id string, problem string, rows bigint")
QUARANTINE = ddl("table_name string, request_id bigint, load_ts timestamp_ntz, movie_id bigint, "
                 "reason string, body string")
REJECTS = ddl("endpoint string, load_ts timestamp_ntz, movie_id bigint, attempts bigint, "
              "last_status int, reason string, over_budget boolean")
INGEST_REPORT = ddl("loaded_at timestamp_ntz, table_name string, row_count bigint, status string")
LIVE_REPORT = ddl("loaded_at timestamp_ntz, table_name string, row_count bigint, rejects bigint, status string")
LIVE_RUNS = ddl("loaded_at timestamp_ntz, status string")
