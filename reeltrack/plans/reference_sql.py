"""Reference SQL (DuckDB dialect) stating what the core tables hold.

Each constant is a complete query over the landed tables registered as views named
``listing_records``, ``detail_responses``, ``credit_responses`` and ``genre_lists``. The
queries are written independently of the Spark plans (window functions and JSON path
extraction instead of aggregates over parsed structs) and serve as test oracles.
"""

from __future__ import annotations

_USABLE = ("status = 200 AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)")


def _int(doc: str, path: str) -> str:
    return (f"(CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS BIGINT) END)")


def _dbl(doc: str, path: str) -> str:
    return (f"(CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS DOUBLE) END)")


def _str(doc: str, path: str) -> str:
    return f"(CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END)"


def _chosen(table: str) -> str:
    return f"""SELECT * FROM {table} WHERE {_USABLE}
    QUALIFY row_number() OVER (PARTITION BY load_ts, movie_id ORDER BY fetched_at DESC, request_id DESC) = 1"""


_RELEASE_DATE = """CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      THEN TRY(make_date(CAST(split_part(release_date, '-', 1) AS INTEGER),
                         CAST(split_part(release_date, '-', 2) AS INTEGER),
                         CAST(split_part(release_date, '-', 3) AS INTEGER))) END"""

LISTED_CTE = f"""listed AS (
  SELECT id AS movie_id, title, original_title, {_RELEASE_DATE} AS release_date,
         original_language, vote_average AS average_rating, vote_count AS rating_count,
         popularity, adult, load_ts AS loaded_at
  FROM listing_records
  QUALIFY row_number() OVER (PARTITION BY load_ts, id
                             ORDER BY page DESC, position DESC, fetched_at DESC, fetch_id DESC) = 1)"""

DETAILS_CTE = f"""chosen_details AS (
  SELECT load_ts, movie_id, request_id, {_int('body', '$.id')} AS body_id,
         {_int('body', '$.budget')} AS budget, {_int('body', '$.revenue')} AS revenue,
         {_int('body', '$.runtime')} AS runtime
  FROM ({_chosen('detail_responses')}))"""

_ENTRY_FIELDS = f"""{_int('e', '$.id')} AS person_id, {_str('e', '$.name')} AS name,
         {_str('e', '$.known_for_department')} AS known_for_department,
         {_int('e', '$.gender')} AS gender, {_dbl('e', '$.popularity')} AS popularity,
         {_str('e', '$.profile_path')} AS profile_path, {_str('e', '$.credit_id')} AS credit_id"""


def _entries_from(source: str) -> str:
    return f"""(
  SELECT request_id, load_ts, movie_id, section, section_order, entry_pos, {_ENTRY_FIELDS},
         CASE WHEN section = 'cast' THEN {_str('e', '$.character')} END AS character,
         CASE WHEN section = 'cast' THEN {_int('e', '$.order')} END AS cast_order,
         CASE WHEN section = 'crew' THEN {_str('e', '$.department')} END AS department,
         CASE WHEN section = 'crew' THEN {_str('e', '$.job')} END AS job
  FROM (
    SELECT request_id, load_ts, movie_id, 'cast' AS section, 0 AS section_order,
           unnest(json_extract(body, '$.cast[*]')) AS e,
           unnest(range(len(json_extract(body, '$.cast[*]')))) AS entry_pos
    FROM {source}
    UNION ALL
    SELECT request_id, load_ts, movie_id, 'crew', 1,
           unnest(json_extract(body, '$.crew[*]')),
           unnest(range(len(json_extract(body, '$.crew[*]'))))
    FROM {source}))"""


ENTRIES_CTE = f"""chosen_credits AS ({_chosen('credit_responses')}),
entries AS {_entries_from('chosen_credits')}"""

RAW_PEOPLE_CTE = """raw_people AS (
  SELECT person_id, name AS person_name, known_for_department, gender, popularity, profile_path,
         load_ts AS loaded_at
  FROM entries WHERE person_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY load_ts, person_id
                             ORDER BY movie_id, section_order, entry_pos) = 1)"""

RAW_CREDITS_CTE = """credit_rows AS (
  SELECT credit_id, movie_id, person_id, upper(section) AS credit_type, character AS character_name,
         department, job, cast_order, load_ts AS loaded_at, section_order, entry_pos
  FROM entries)"""

RAW_MOVIE_GENRES_CTE = """raw_movie_genres AS (
  SELECT DISTINCT movie_id, genre_id, loaded_at FROM (
    SELECT id AS movie_id, unnest(genre_ids) AS genre_id, load_ts AS loaded_at FROM listing_records)
  WHERE genre_id IS NOT NULL)"""

RAW_GENRES_CTE = """raw_genres AS (
  SELECT g.id AS genre_id, g.name AS genre_name, loaded_at FROM (
    SELECT load_ts AS loaded_at, unnest(genres) AS g FROM genre_lists
    QUALIFY row_number() OVER (PARTITION BY load_ts ORDER BY fetched_at DESC) = 1))"""


def _snapshot_cte(name: str, rows: str, key: str, metrics: list[str]) -> str:
    differs = " OR ".join(f"{m} IS DISTINCT FROM lag({m}) OVER w" for m in metrics)
    return f"""{name} AS (
  SELECT * EXCLUDE (opens), loaded_at AS valid_from,
         lead(loaded_at) OVER (PARTITION BY {key} ORDER BY loaded_at) AS valid_to
  FROM (SELECT *, (row_number() OVER w = 1 OR {differs}) AS opens
        FROM {rows} WINDOW w AS (PARTITION BY {key} ORDER BY loaded_at))
  WHERE opens)"""


def _dim_select(stg: str, snap: str, key: str, metrics: list[str], current: list[str]) -> str:
    """Current values from staging; the first and the last but one of each metric's versions
    from a list of them in order of time."""
    seen = ", ".join(f"list({m} ORDER BY valid_from) AS {m}_seen" for m in metrics)
    before = {m: f"ifnull({m}_seen[-2], {m})" for m in metrics}
    columns = [key, *current, *(f"{m}_seen[1] AS first_{m}" for m in metrics), *(f"{before[m]} AS previous_{m}" for m in metrics),
               *(f"{m} - {m}_seen[1] AS {m}_change_since_first" for m in metrics),
               *(f"{m} - {before[m]} AS {m}_change_since_last" for m in metrics), "loaded_at"]
    return f"SELECT {', '.join(columns)} FROM {stg} LEFT JOIN (SELECT {key}, {seen} FROM {snap} GROUP BY {key}) USING ({key})"


_MOVIE_METRICS = ["popularity", "average_rating", "rating_count"]
_STG_MOVIES_CTE = """stg_movies AS (
  SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY loaded_at DESC) = 1)"""
_STG_PEOPLE_CTE = """stg_people AS (
  SELECT * FROM raw_people QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY loaded_at DESC) = 1)"""

RAW_MOVIES = f"""WITH {LISTED_CTE}, {DETAILS_CTE}
SELECT l.movie_id, l.title, l.original_title, l.release_date, l.original_language, l.average_rating,
       l.rating_count, l.popularity, l.adult, d.budget, d.revenue, d.runtime, l.loaded_at
FROM listed l LEFT JOIN chosen_details d ON d.load_ts = l.loaded_at AND d.movie_id = l.movie_id"""

RAW_PEOPLE = f"WITH {ENTRIES_CTE}, {RAW_PEOPLE_CTE} SELECT * FROM raw_people"

RAW_MOVIE_CREDITS = f"""WITH {ENTRIES_CTE}, {RAW_CREDITS_CTE}
SELECT credit_id, movie_id, person_id, credit_type, character_name, department, job, cast_order, loaded_at
FROM credit_rows"""

RAW_MOVIE_GENRES = f"WITH {RAW_MOVIE_GENRES_CTE} SELECT * FROM raw_movie_genres"

RAW_GENRES = f"WITH {RAW_GENRES_CTE} SELECT * FROM raw_genres"

STG_MOVIES = f"WITH {LISTED_CTE}, {_STG_MOVIES_CTE} SELECT * FROM stg_movies"

STG_PEOPLE = f"WITH {ENTRIES_CTE}, {RAW_PEOPLE_CTE}, {_STG_PEOPLE_CTE} SELECT * FROM stg_people"

MOVIES_SNAPSHOT = f"""WITH {LISTED_CTE}, {_snapshot_cte('movies_snapshot', 'listed', 'movie_id', _MOVIE_METRICS)}
SELECT movie_id, title, original_title, release_date, original_language, average_rating, rating_count,
       popularity, adult, loaded_at, valid_from, valid_to FROM movies_snapshot"""

PEOPLE_SNAPSHOT = f"""WITH {ENTRIES_CTE}, {RAW_PEOPLE_CTE},
{_snapshot_cte('people_snapshot', 'raw_people', 'person_id', ['popularity'])}
SELECT person_id, person_name, known_for_department, gender, popularity, profile_path, loaded_at,
       valid_from, valid_to FROM people_snapshot"""

DIM_MOVIES_CTES = (f"{LISTED_CTE}, {_STG_MOVIES_CTE}, "
                   f"{_snapshot_cte('movies_snapshot', 'listed', 'movie_id', _MOVIE_METRICS)}, "
                   f"""dim_movies AS ({_dim_select('stg_movies', 'movies_snapshot', 'movie_id', _MOVIE_METRICS,
                                                   ['title', 'original_title', 'release_date', 'original_language',
                                                    'adult', 'popularity', 'average_rating', 'rating_count'])})""")

DIM_MOVIES = f"WITH {DIM_MOVIES_CTES} SELECT * FROM dim_movies"

DIM_PEOPLE_CTES = (f"{ENTRIES_CTE}, {RAW_PEOPLE_CTE}, {_STG_PEOPLE_CTE}, "
                   f"{_snapshot_cte('people_snapshot', 'raw_people', 'person_id', ['popularity'])}, "
                   f"""dim_people AS ({_dim_select('stg_people', 'people_snapshot', 'person_id', ['popularity'],
                                                   ['person_name', 'known_for_department', 'gender', 'popularity'])})""")

DIM_PEOPLE = f"WITH {DIM_PEOPLE_CTES} SELECT * FROM dim_people"

REF_GENRES_CTES = f"""{RAW_GENRES_CTE}, ref_genres AS (
  SELECT * FROM raw_genres WHERE loaded_at = (SELECT max(load_ts) FROM genre_lists))"""

REF_GENRES = f"WITH {REF_GENRES_CTES} SELECT * FROM ref_genres"

BRIDGE_MOVIE_GENRES_CTES = f"""{RAW_MOVIE_GENRES_CTE}, bridge_movie_genres AS (
  SELECT movie_id, genre_id, max(loaded_at) AS loaded_at FROM raw_movie_genres GROUP BY movie_id, genre_id)"""

BRIDGE_MOVIE_GENRES = f"WITH {BRIDGE_MOVIE_GENRES_CTES} SELECT * FROM bridge_movie_genres"

BRIDGE_MOVIE_CREDITS_CTES = f"""{ENTRIES_CTE}, {RAW_CREDITS_CTE}, bridge_movie_credits AS (
  SELECT credit_id, movie_id, person_id, credit_type, character_name, department, job, cast_order, loaded_at
  FROM credit_rows WHERE credit_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY credit_id
                             ORDER BY loaded_at DESC, movie_id DESC, section_order DESC, entry_pos DESC) = 1)"""

BRIDGE_MOVIE_CREDITS = f"WITH {BRIDGE_MOVIE_CREDITS_CTES} SELECT * FROM bridge_movie_credits"

KEYED_FETCH_RESULTS = f"""SELECT 'details' AS endpoint, load_ts, movie_id, request_id, attempt, fetched_at, body
FROM ({_chosen('detail_responses')})
UNION ALL
SELECT 'credits', load_ts, movie_id, request_id, attempt, fetched_at, body
FROM ({_chosen('credit_responses')})"""


# Reports over the marts -----------------------------------------------------------------

CHECK_NOT_NULL = f"WITH {DIM_MOVIES_CTES} SELECT movie_id, title, loaded_at FROM dim_movies WHERE popularity IS NULL"

CHECK_UNIQUE = f"""WITH {ENTRIES_CTE}, {RAW_CREDITS_CTE}
SELECT loaded_at, credit_id, count(*) AS occurrences,
       count(DISTINCT {{'c': credit_id, 'm': movie_id, 'p': person_id, 't': credit_type, 'ch': character_name,
                        'd': department, 'j': job, 'o': cast_order, 'l': loaded_at}}) AS distinct_rows
FROM credit_rows WHERE credit_id IS NOT NULL GROUP BY loaded_at, credit_id HAVING count(*) > 1"""

CHECK_RELATIONSHIP = f"""WITH {BRIDGE_MOVIE_GENRES_CTES}, {REF_GENRES_CTES}
SELECT * FROM bridge_movie_genres
WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM ref_genres WHERE genre_id IS NOT NULL)"""

DEFAULT_SUMS = f"""WITH {DIM_MOVIES_CTES}
SELECT original_language, adult, count(*) AS movies, sum(popularity) AS sum_popularity,
       sum(average_rating) AS sum_average_rating, sum(rating_count) AS sum_rating_count,
       sum(popularity_change_since_first) AS sum_popularity_change_since_first,
       sum(popularity_change_since_last) AS sum_popularity_change_since_last,
       sum(rating_count_change_since_last) AS sum_rating_count_change_since_last
FROM dim_movies GROUP BY original_language, adult"""

DEFAULT_COUNTS = f"""WITH {BRIDGE_MOVIE_CREDITS_CTES}
SELECT credit_type, count(credit_id) AS credit_ids, count(movie_id) AS movie_ids, count(person_id) AS person_ids
FROM bridge_movie_credits GROUP BY credit_type"""

BRIDGE_JOIN = f"""WITH {BRIDGE_MOVIE_GENRES_CTES}, {DIM_MOVIES_CTES}, {REF_GENRES_CTES}
SELECT b.movie_id, b.genre_id, d.title, r.genre_name, d.popularity
FROM bridge_movie_genres b JOIN dim_movies d ON d.movie_id = b.movie_id JOIN ref_genres r ON r.genre_id = b.genre_id"""

CREDIT_BRIDGE_JOIN = f"""WITH {BRIDGE_MOVIE_CREDITS_CTES}, {DIM_MOVIES_CTES},
{DIM_PEOPLE_CTES.replace(ENTRIES_CTE + ', ', '')}
SELECT b.credit_id, b.movie_id, d.title, b.person_id, p.person_name, b.credit_type, b.character_name, b.job
FROM bridge_movie_credits b JOIN dim_movies d ON d.movie_id = b.movie_id JOIN dim_people p ON p.person_id = b.person_id"""

_REF_WITH_ORDINAL = """ref_ordinal AS (
  SELECT g.id AS genre_id, g.name AS genre_name, ord FROM (
    SELECT load_ts, unnest(genres) AS g, unnest(range(len(genres))) AS ord FROM genre_lists
    QUALIFY row_number() OVER (PARTITION BY load_ts ORDER BY fetched_at DESC) = 1)
  WHERE load_ts = (SELECT max(load_ts) FROM genre_lists))"""

GENRE_POPULARITY_SUMMARY = f"""WITH {BRIDGE_MOVIE_GENRES_CTES}, {DIM_MOVIES_CTES}, {_REF_WITH_ORDINAL}
SELECT b.genre_id, (SELECT r.genre_name FROM ref_ordinal r WHERE r.genre_id = b.genre_id ORDER BY r.ord LIMIT 1) AS genre_name,
       count(DISTINCT b.movie_id) AS movies, sum(d.popularity) AS sum_popularity,
       sum(d.popularity_change_since_last) AS sum_popularity_change_since_last,
       avg(d.average_rating) AS mean_average_rating
FROM bridge_movie_genres b LEFT JOIN dim_movies d ON d.movie_id = b.movie_id
GROUP BY b.genre_id"""

PERSON_FILMOGRAPHY = f"""WITH {BRIDGE_MOVIE_CREDITS_CTES}, {DIM_MOVIES_CTES},
{DIM_PEOPLE_CTES.replace(ENTRIES_CTE + ', ', '')},
films AS (
  SELECT p.person_id, count(*) AS movies, sum(d.popularity) AS sum_movie_popularity
  FROM (SELECT DISTINCT person_id, movie_id FROM bridge_movie_credits
        WHERE person_id IS NOT NULL AND movie_id IS NOT NULL) p
  LEFT JOIN dim_movies d ON d.movie_id = p.movie_id GROUP BY p.person_id)
SELECT c.person_id, dp.person_name, c.cast_credits, c.crew_credits, coalesce(f.movies, 0) AS movies,
       f.sum_movie_popularity
FROM (SELECT person_id, count(*) FILTER (WHERE credit_type = 'CAST') AS cast_credits,
             count(*) FILTER (WHERE credit_type = 'CREW') AS crew_credits
      FROM bridge_movie_credits WHERE person_id IS NOT NULL GROUP BY person_id) c
LEFT JOIN films f USING (person_id) LEFT JOIN dim_people dp USING (person_id)"""

DEPARTMENT_JOB_COUNTS = f"""WITH {BRIDGE_MOVIE_CREDITS_CTES}
SELECT department, job, count(*) AS credits, count(DISTINCT person_id) AS people, count(DISTINCT movie_id) AS movies
FROM bridge_movie_credits WHERE credit_type = 'CREW' GROUP BY department, job"""

TOP_POPULARITY_MOVERS = f"""WITH {DIM_MOVIES_CTES}
SELECT CAST(row_number() OVER (ORDER BY popularity_change_since_last DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, popularity, previous_popularity, popularity_change_since_last
FROM dim_movies WHERE popularity_change_since_last IS NOT NULL
ORDER BY popularity_change_since_last DESC, movie_id LIMIT 20"""

TOP_PEOPLE_MOVERS = f"""WITH {DIM_PEOPLE_CTES}
SELECT CAST(row_number() OVER (ORDER BY popularity_change_since_last DESC, person_id) AS INTEGER) AS rank,
       person_id, person_name, popularity, previous_popularity, popularity_change_since_last
FROM dim_people WHERE popularity_change_since_last IS NOT NULL
ORDER BY popularity_change_since_last DESC, person_id LIMIT 20"""

LANGUAGE_SUMMARY = f"""WITH {DIM_MOVIES_CTES}
SELECT nullif(lower(regexp_replace(original_language, '^\\s+|\\s+$', '', 'g')), '') AS language,
       count(*) AS movies, count(*) FILTER (WHERE popularity IS NULL) AS null_popularity,
       sum(popularity) AS sum_popularity, avg(average_rating) AS mean_average_rating
FROM dim_movies GROUP BY 1"""

MOVIE_CAST_SIZE = f"""WITH {DIM_MOVIES_CTES}, {BRIDGE_MOVIE_CREDITS_CTES}
SELECT d.movie_id, count(b.credit_id) FILTER (WHERE b.credit_type = 'CAST') AS cast_credits,
       count(b.credit_id) FILTER (WHERE b.credit_type = 'CREW') AS crew_credits,
       count(DISTINCT b.person_id) AS people
FROM dim_movies d LEFT JOIN bridge_movie_credits b ON b.movie_id = d.movie_id GROUP BY d.movie_id"""

RELEASE_YEAR_SUMMARY = f"""WITH {DIM_MOVIES_CTES}
SELECT CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS movies, avg(popularity) AS mean_popularity,
       avg(average_rating) AS mean_average_rating, sum(rating_count) AS sum_rating_count
FROM dim_movies GROUP BY 1"""

MOVIE_PERSON_PAIRS = f"""WITH {BRIDGE_MOVIE_CREDITS_CTES}
SELECT movie_id, person_id, count(*) AS credits, bool_or(credit_type = 'CAST') AS in_cast,
       bool_or(credit_type = 'CREW') AS in_crew,
       coalesce(list_sort(list(DISTINCT job) FILTER (WHERE credit_type = 'CREW' AND job IS NOT NULL)), []) AS jobs
FROM bridge_movie_credits WHERE movie_id IS NOT NULL AND person_id IS NOT NULL GROUP BY movie_id, person_id"""


# Responses -------------------------------------------------------------------------------

MOVIE_FINANCIALS = f"""WITH rm AS ({RAW_MOVIES}), known AS (
  SELECT movie_id,
         list(title ORDER BY loaded_at)[-1] AS title,
         (list(budget ORDER BY loaded_at) FILTER (WHERE budget > 0))[-1] AS budget,
         (list(revenue ORDER BY loaded_at) FILTER (WHERE revenue > 0))[-1] AS revenue,
         (list(runtime ORDER BY loaded_at) FILTER (WHERE runtime > 0))[-1] AS runtime,
         (list(revenue ORDER BY loaded_at) FILTER (WHERE revenue > 0))[1] AS first_revenue
  FROM rm GROUP BY movie_id)
SELECT *, revenue - first_revenue AS revenue_growth, revenue - budget AS profit, revenue / budget AS return_ratio FROM known"""

COLLABORATIONS = f"""WITH {BRIDGE_MOVIE_CREDITS_CTES}, {DIM_PEOPLE_CTES.replace(ENTRIES_CTE + ', ', '')}
SELECT a.person_id AS person_a, b.person_id AS person_b,
       (SELECT person_name FROM dim_people d WHERE d.person_id = a.person_id) AS name_a,
       (SELECT person_name FROM dim_people d WHERE d.person_id = b.person_id) AS name_b,
       count(DISTINCT a.movie_id) AS movies
FROM bridge_movie_credits a JOIN bridge_movie_credits b ON a.movie_id = b.movie_id AND a.person_id < b.person_id
GROUP BY a.person_id, b.person_id"""

MOVIE_PROFILES = f"""WITH {DIM_MOVIES_CTES}, {BRIDGE_MOVIE_GENRES_CTES}, {_REF_WITH_ORDINAL}, {BRIDGE_MOVIE_CREDITS_CTES},
{DIM_PEOPLE_CTES.replace(ENTRIES_CTE + ', ', '')},
names AS (SELECT * FROM ref_ordinal QUALIFY row_number() OVER (PARTITION BY genre_id ORDER BY ord) = 1),
credits AS (SELECT c.*, p.person_name FROM bridge_movie_credits c LEFT JOIN dim_people p USING (person_id))
SELECT movie_id, title, release_date, popularity, popularity_change_since_last,
       ifnull((SELECT list(n.genre_name ORDER BY n.genre_id) FROM bridge_movie_genres b JOIN names n USING (genre_id)
               WHERE b.movie_id = d.movie_id AND n.genre_name IS NOT NULL), []) AS genres,
       ifnull((SELECT list(row(person_id, person_name, character_name) ORDER BY cast_order NULLS LAST, credit_id)
               FROM credits c WHERE c.movie_id = d.movie_id AND credit_type = 'CAST'), []) AS cast_members,
       ifnull((SELECT list(row(person_id, person_name, department, job) ORDER BY credit_id)
               FROM credits c WHERE c.movie_id = d.movie_id AND credit_type = 'CREW'), []) AS crew_members
FROM dim_movies d"""


def _distinct_requests(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at) = 1)"


_OK = f"({_USABLE})"

FETCH_REJECTS = f"""WITH per_key AS (
  SELECT endpoint, load_ts, movie_id, count(DISTINCT request_id) AS attempts,
         bool_or(coalesce({_OK}, false)) AS ok, bool_or(status = 200) AS any_200,
         arg_max(status, (fetched_at, request_id)) AS last_status
  FROM (SELECT 'details' AS endpoint, * FROM detail_responses UNION ALL
        SELECT 'credits', * FROM credit_responses)
  GROUP BY endpoint, load_ts, movie_id),
rejects AS (SELECT * FROM per_key WHERE NOT ok)
SELECT endpoint, load_ts, movie_id, attempts, last_status,
       CASE WHEN any_200 THEN 'unparseable' ELSE 'http_error' END AS reason,
       count(*) OVER (PARTITION BY endpoint, load_ts) > 10 AS over_budget
FROM rejects"""

FETCH_RUN_STATS = f"""WITH r AS (
  SELECT 'details' AS endpoint, * FROM detail_responses UNION ALL SELECT 'credits', * FROM credit_responses),
keys AS (
  SELECT endpoint, load_ts, count(*) AS keys, count(*) FILTER (WHERE ok) AS succeeded FROM (
    SELECT endpoint, load_ts, movie_id, bool_or(coalesce({_OK}, false)) AS ok FROM r GROUP BY ALL) GROUP BY ALL),
reqs AS (
  SELECT endpoint, load_ts, count(DISTINCT request_id) AS requests,
         count(DISTINCT request_id) FILTER (WHERE attempt > 1) AS retries,
         count(DISTINCT request_id) FILTER (WHERE status = 429) AS status_429,
         count(DISTINCT request_id) FILTER (WHERE status BETWEEN 500 AND 599) AS status_5xx,
         min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
  FROM r GROUP BY ALL)
SELECT endpoint, load_ts, keys, requests, retries, succeeded, keys - succeeded AS rejected, status_429, status_5xx,
       first_fetched_at, last_fetched_at
FROM keys JOIN reqs USING (endpoint, load_ts)"""

LATE_LANDINGS = """SELECT DISTINCT table_name, item_id, load_ts, fetched_at,
       epoch_us(fetched_at) / 3600000000.0 - epoch_us(load_ts) / 3600000000.0 AS hours_late
FROM (SELECT 'listing_records' AS table_name, fetch_id AS item_id, load_ts, fetched_at FROM listing_records
      UNION ALL SELECT 'detail_responses', request_id, load_ts, fetched_at FROM detail_responses
      UNION ALL SELECT 'credit_responses', request_id, load_ts, fetched_at FROM credit_responses)
WHERE epoch_us(fetched_at) - epoch_us(load_ts) >= 24 * 3600000000"""

PARSE_DETAIL_BODIES = f"""SELECT request_id, load_ts, movie_id, attempt, fetched_at, {_int('body', '$.id')} AS body_id,
       {_int('body', '$.budget')} AS budget, {_int('body', '$.revenue')} AS revenue, {_int('body', '$.runtime')} AS runtime
FROM {_distinct_requests('detail_responses')} WHERE {_USABLE}"""

PARSE_CREDIT_BODIES = f"""WITH usable AS (SELECT * FROM {_distinct_requests('credit_responses')} WHERE {_USABLE})
SELECT request_id, load_ts, movie_id, section, CAST(entry_pos AS INTEGER) AS entry_pos, person_id, name,
       known_for_department, gender, popularity, profile_path, credit_id, character, cast_order, department, job
FROM {_entries_from('usable')}"""

RESPONSE_QUARANTINE = f"""WITH r AS (
  SELECT 'detail_responses' AS table_name, * FROM {_distinct_requests('detail_responses')} WHERE status = 200
  UNION ALL
  SELECT 'credit_responses', * FROM {_distinct_requests('credit_responses')} WHERE status = 200),
flagged AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS ok FROM r)
SELECT table_name, request_id, load_ts, movie_id, 'unparseable' AS reason, body FROM flagged WHERE NOT ok
UNION ALL
SELECT table_name, request_id, load_ts, movie_id, 'missing_cast', body FROM flagged
WHERE ok AND table_name = 'credit_responses' AND coalesce(json_type(body, '$.cast'), 'NULL') = 'NULL'
UNION ALL
SELECT table_name, request_id, load_ts, movie_id, 'missing_crew', body FROM flagged
WHERE ok AND table_name = 'credit_responses' AND coalesce(json_type(body, '$.crew'), 'NULL') = 'NULL'"""

DETAIL_ID_MISMATCHES = f"""WITH {DETAILS_CTE}
SELECT load_ts, movie_id, request_id, body_id FROM chosen_details WHERE body_id IS NULL OR body_id <> movie_id"""


# Diagnostics of the landings ----------------------------------------------------------------

_LANDED = """landed AS (SELECT * FROM listing_records
  QUALIFY row_number() OVER (PARTITION BY fetch_id, position ORDER BY fetched_at) = 1)"""

MOVIE_RANK_HISTORY = f"""WITH {_LANDED}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY load_ts ORDER BY page, position, fetched_at, fetch_id) AS rnk FROM landed)
SELECT load_ts, id AS movie_id, min(rnk) AS best_rank, count(*) AS appearances, count(DISTINCT page) AS pages
FROM ranked GROUP BY load_ts, id"""

LISTING_PREVIEW = f"""WITH {_LANDED}
SELECT load_ts, CAST(ord AS INTEGER) AS ord, page, position, fetch_id, id, title, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY load_ts ORDER BY page, position, fetched_at, fetch_id) AS ord FROM landed)
WHERE ord <= 5"""

LISTING_CONFLICTS = f"""WITH {_LANDED}
SELECT load_ts, id AS movie_id, count(*) AS records,
       count(DISTINCT {{'a': title, 'b': original_title, 'c': release_date, 'd': original_language, 'e': vote_average,
                        'f': vote_count, 'g': popularity, 'h': adult, 'i': genre_ids}}) AS versions,
       arg_max(fetch_id, (page, position, fetched_at, fetch_id)) AS kept_fetch_id,
       arg_max(position, (page, position, fetched_at, fetch_id)) AS kept_position
FROM landed GROUP BY load_ts, id HAVING versions > 1"""

PERSON_CONFLICTS = f"""WITH {ENTRIES_CTE}
SELECT load_ts, person_id, count(*) AS entries,
       count(DISTINCT {{'a': name, 'b': known_for_department, 'c': gender, 'd': popularity, 'e': profile_path}}) AS versions
FROM entries WHERE person_id IS NOT NULL GROUP BY load_ts, person_id HAVING versions > 1"""

RELEASE_DATE_REJECTS = f"""WITH {_LANDED}
SELECT release_date, count(*) AS records, count(DISTINCT id) AS movies FROM landed
WHERE release_date IS NOT NULL AND ({_RELEASE_DATE}) IS NULL GROUP BY release_date"""

DROPPED_MOVIES = f"""WITH {LISTED_CTE}, {_STG_MOVIES_CTE}, loads AS (SELECT DISTINCT load_ts FROM listing_records)
SELECT movie_id, title, loaded_at AS last_loaded_at,
       (SELECT count(*) FROM loads WHERE load_ts > s.loaded_at) AS loads_missed
FROM stg_movies s WHERE loaded_at < (SELECT max(load_ts) FROM listing_records)"""

FETCH_PLAN = """SELECT DISTINCT load_ts, e.endpoint, id AS movie_id,
       CASE WHEN e.endpoint = 'details' THEN 'movie/' || id ELSE 'movie/' || id || '/credits' END AS path
FROM listing_records, (VALUES ('details'), ('credits')) e(endpoint) WHERE id IS NOT NULL"""

CREDIT_CHANGES = f"""WITH {ENTRIES_CTE}, {RAW_CREDITS_CTE}
SELECT credit_id, count(DISTINCT loaded_at) AS loads,
       count(DISTINCT {{'a': movie_id, 'b': person_id, 'c': credit_type, 'd': character_name, 'e': department,
                        'f': job, 'g': cast_order}}) AS versions,
       min(loaded_at) AS first_seen, max(loaded_at) AS last_seen
FROM credit_rows WHERE credit_id IS NOT NULL GROUP BY credit_id HAVING versions > 1"""

LOOKUP_SCAN = """SELECT load_ts, fetched_at, CAST(ordinal AS INTEGER) AS ordinal, g.id AS genre_id, g.name AS genre_name FROM (
  SELECT load_ts, fetched_at, unnest(genres) AS g, unnest(range(len(genres))) AS ordinal FROM genre_lists)"""

PAGED_SCAN = f"""WITH {_LANDED}
SELECT row_number() OVER (ORDER BY page, position, fetched_at, fetch_id) AS ord, fetch_id, page, position, fetched_at,
       id, title, original_title, release_date, original_language, vote_average, vote_count, popularity, adult, genre_ids
FROM landed WHERE load_ts = (SELECT max(load_ts) FROM listing_records) AND page BETWEEN 1 AND 25"""


# Series ---------------------------------------------------------------------------------------

MOVIE_METRIC_SERIES = f"""WITH {LISTED_CTE}
SELECT loaded_at, movie_id, popularity, average_rating, rating_count,
       lag(loaded_at) OVER w AS prev_loaded_at, popularity - lag(popularity) OVER w AS popularity_delta
FROM listed WINDOW w AS (PARTITION BY movie_id ORDER BY loaded_at)"""

PERSON_METRIC_SERIES = f"""WITH {ENTRIES_CTE}, {RAW_PEOPLE_CTE}
SELECT loaded_at, person_id, popularity, lag(loaded_at) OVER w AS prev_loaded_at,
       popularity - lag(popularity) OVER w AS popularity_delta
FROM raw_people WINDOW w AS (PARTITION BY person_id ORDER BY loaded_at)"""

_LOADS = """loads AS (SELECT load_ts, lag(load_ts) OVER (ORDER BY load_ts) AS prev_ts
  FROM (SELECT DISTINCT load_ts FROM listing_records))"""

GENRE_PAIR_CHURN = f"""WITH {RAW_MOVIE_GENRES_CTE}, {_LOADS}
SELECT l.load_ts,
  (SELECT count(*) FROM raw_movie_genres p WHERE p.loaded_at = l.load_ts) AS pairs,
  (SELECT count(*) FROM raw_movie_genres p WHERE p.loaded_at = l.load_ts AND NOT EXISTS (
     SELECT 1 FROM raw_movie_genres q WHERE q.loaded_at = l.prev_ts AND q.movie_id = p.movie_id AND q.genre_id = p.genre_id)) AS added,
  (SELECT count(*) FROM raw_movie_genres q WHERE q.loaded_at = l.prev_ts AND NOT EXISTS (
     SELECT 1 FROM raw_movie_genres p WHERE p.loaded_at = l.load_ts AND q.movie_id = p.movie_id AND q.genre_id = p.genre_id)) AS removed
FROM loads l"""

GENRE_LOAD_SERIES = f"""WITH {RAW_MOVIE_GENRES_CTE}, {LISTED_CTE}
SELECT g.loaded_at, g.genre_id, count(*) AS movies, sum(l.popularity) AS sum_popularity
FROM raw_movie_genres g LEFT JOIN listed l ON l.loaded_at = g.loaded_at AND l.movie_id = g.movie_id
GROUP BY g.loaded_at, g.genre_id"""

_MOVIES_SNAPSHOT_CTES = f"{LISTED_CTE}, {_snapshot_cte('movies_snapshot', 'listed', 'movie_id', _MOVIE_METRICS)}"

LISTING_CHURN = f"""WITH {_MOVIES_SNAPSHOT_CTES}, {_LOADS}, per AS (
  SELECT l.load_ts,
    (SELECT count(*) FROM listed m WHERE m.loaded_at = l.load_ts) AS listed,
    (SELECT count(*) FROM listed m WHERE m.loaded_at = l.load_ts AND NOT EXISTS (
       SELECT 1 FROM listed e WHERE e.movie_id = m.movie_id AND e.loaded_at < l.load_ts)) AS new_movies,
    (SELECT count(*) FROM listed m WHERE m.loaded_at = l.load_ts
       AND EXISTS (SELECT 1 FROM listed e WHERE e.movie_id = m.movie_id AND e.loaded_at < l.load_ts)
       AND NOT EXISTS (SELECT 1 FROM listed e WHERE e.movie_id = m.movie_id AND e.loaded_at = l.prev_ts)) AS "returning",
    (SELECT count(*) FROM listed e WHERE e.loaded_at = l.prev_ts AND NOT EXISTS (
       SELECT 1 FROM listed m WHERE m.movie_id = e.movie_id AND m.loaded_at = l.load_ts)) AS dropped,
    (SELECT count(*) FROM movies_snapshot v WHERE v.valid_from = l.load_ts AND EXISTS (
       SELECT 1 FROM listed e WHERE e.movie_id = v.movie_id AND e.loaded_at < l.load_ts)) AS changed
  FROM loads l)
SELECT load_ts, listed, new_movies, "returning", dropped, changed, listed - new_movies - changed AS unchanged FROM per"""

VERSION_STATS = f"""WITH {_MOVIES_SNAPSHOT_CTES}
SELECT l.movie_id, count(*) AS loads_listed,
       (SELECT count(*) FROM movies_snapshot v WHERE v.movie_id = l.movie_id) AS versions,
       min(loaded_at) AS first_seen, max(loaded_at) AS last_seen,
       (SELECT valid_from FROM movies_snapshot v WHERE v.movie_id = l.movie_id AND v.valid_to IS NULL) AS current_since
FROM listed l GROUP BY l.movie_id"""

GENRE_LIST_HISTORY = """WITH latest AS (
  SELECT load_ts, genres FROM genre_lists
  QUALIFY row_number() OVER (PARTITION BY load_ts ORDER BY fetched_at DESC) = 1),
lists AS (SELECT load_ts, genres, row_number() OVER (ORDER BY load_ts) AS idx FROM latest),
elems AS (
  SELECT load_ts, idx, g.id AS genre_id, g.name AS genre_name, ord FROM (
    SELECT load_ts, idx, unnest(genres) AS g, unnest(range(len(genres))) AS ord FROM lists) WHERE g.id IS NOT NULL),
firsts AS (SELECT * FROM elems QUALIFY row_number() OVER (PARTITION BY load_ts, genre_id ORDER BY ord) = 1),
marked AS (
  SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                   OR genre_name IS DISTINCT FROM lag(genre_name) OVER w THEN 1 ELSE 0 END AS opens
  FROM firsts WINDOW w AS (PARTITION BY genre_id ORDER BY idx)),
versions AS (
  SELECT *, sum(opens) OVER (PARTITION BY genre_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS v FROM marked)
SELECT genre_id, arg_min(genre_name, idx) AS genre_name, min(load_ts) AS valid_from,
       (SELECT load_ts FROM lists n WHERE n.idx = max(versions.idx) + 1) AS valid_to
FROM versions GROUP BY genre_id, v"""

GENRE_RENAME_IMPACT = f"""WITH {RAW_MOVIE_GENRES_CTE}, latest AS (
  SELECT load_ts, genres, lag(load_ts) OVER (ORDER BY load_ts) AS before FROM (
    SELECT * FROM genre_lists QUALIFY row_number() OVER (PARTITION BY load_ts ORDER BY fetched_at DESC) = 1)),
names AS (
  SELECT load_ts, before, g.id AS genre_id, g.name AS name FROM (
    SELECT load_ts, before, unnest(genres) AS g, unnest(range(len(genres))) AS ord FROM latest)
  WHERE g.id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY load_ts, g.id ORDER BY ord) = 1)
SELECT n.load_ts AS renamed_at, n.genre_id, p.movie_id, o.name AS old_name, n.name AS new_name
FROM names n JOIN names o ON o.load_ts = n.before AND o.genre_id = n.genre_id AND o.name IS DISTINCT FROM n.name
JOIN raw_movie_genres p ON p.loaded_at = n.load_ts AND p.genre_id = n.genre_id
JOIN raw_movie_genres q ON q.loaded_at = n.before AND q.genre_id = n.genre_id AND q.movie_id = p.movie_id"""

MOVIE_POPULARITY_PERCENTILES_EXACT = f"""WITH {LISTED_CTE}, ranked AS (
  SELECT loaded_at AS load_ts, popularity, row_number() OVER (PARTITION BY loaded_at ORDER BY popularity) AS r,
         count(*) OVER (PARTITION BY loaded_at) AS movies
  FROM listed WHERE popularity IS NOT NULL)
SELECT load_ts, movies, max(popularity) FILTER (WHERE r = (movies + 1) // 2) AS p50,
       max(popularity) FILTER (WHERE r = (9 * movies + 9) // 10) AS p90,
       max(popularity) FILTER (WHERE r = (99 * movies + 99) // 100) AS p99
FROM ranked GROUP BY load_ts, movies"""

SNAPSHOT_DELTA = f"""WITH {LISTED_CTE}, newest AS (SELECT max(load_ts) AS n FROM listing_records),
prior_rows AS (SELECT * FROM listed WHERE loaded_at < (SELECT n FROM newest)),
{_snapshot_cte('prior', 'prior_rows', 'movie_id', _MOVIE_METRICS)},
batch AS (SELECT * FROM listed WHERE loaded_at = (SELECT n FROM newest)),
open_v AS (SELECT * FROM prior WHERE valid_to IS NULL),
changed AS (
  SELECT b.*, o.valid_from AS open_from, o.popularity AS op, o.average_rating AS oa, o.rating_count AS oc
  FROM batch b LEFT JOIN open_v o USING (movie_id)
  WHERE o.movie_id IS NULL OR b.popularity IS DISTINCT FROM o.popularity
     OR b.average_rating IS DISTINCT FROM o.average_rating OR b.rating_count IS DISTINCT FROM o.rating_count)
SELECT movie_id, 'close' AS action, open_from AS valid_from, loaded_at AS valid_to, op AS popularity,
       oa AS average_rating, oc AS rating_count FROM changed WHERE open_from IS NOT NULL
UNION ALL
SELECT movie_id, 'open', loaded_at, CAST(NULL AS TIMESTAMP), popularity, average_rating, rating_count FROM changed"""


def _as_of(table: str) -> str:
    return f"(SELECT load_ts FROM (SELECT DISTINCT load_ts FROM {table}) ORDER BY load_ts LIMIT 1 OFFSET 7)"


DIM_MOVIES_AS_OF = ("WITH " + DIM_MOVIES_CTES.replace(
    "FROM listing_records\n", f"FROM listing_records WHERE load_ts <= {_as_of('listing_records')}\n", 1) + """
SELECT movie_id, title, popularity, average_rating, rating_count, first_popularity, first_average_rating,
       first_rating_count, previous_popularity, previous_average_rating, previous_rating_count,
       popularity_change_since_first, popularity_change_since_last, rating_count_change_since_last, loaded_at
FROM dim_movies""")

DIM_PEOPLE_AS_OF = ("WITH " + DIM_PEOPLE_CTES.replace(
    "SELECT * FROM credit_responses WHERE",
    f"SELECT * FROM credit_responses WHERE load_ts <= {_as_of('credit_responses')} AND", 1)
    + " SELECT * FROM dim_people")

BATCH_PROFILE = f"""WITH {RAW_MOVIE_GENRES_CTE}, {RAW_GENRES_CTE}, {ENTRIES_CTE}, {RAW_PEOPLE_CTE}, {RAW_CREDITS_CTE},
rm AS ({RAW_MOVIES})
SELECT loaded_at, 'raw_movies' AS table_name, count(*) AS row_count, 13 AS column_count, count(DISTINCT movie_id) AS distinct_keys FROM rm GROUP BY 1
UNION ALL SELECT loaded_at, 'raw_people', count(*), 7, count(DISTINCT person_id) FROM raw_people GROUP BY 1
UNION ALL SELECT loaded_at, 'raw_movie_credits', count(*), 9, count(DISTINCT credit_id) FROM credit_rows GROUP BY 1
UNION ALL SELECT loaded_at, 'raw_movie_genres', count(*), 3, count(DISTINCT movie_id) FROM raw_movie_genres GROUP BY 1
UNION ALL SELECT loaded_at, 'raw_genres', count(*), 3, count(DISTINCT genre_id) FROM raw_genres GROUP BY 1"""


# Runs and streams: what their final tables hold -------------------------------------------------

_ALL_MARTS_CTES = (f"{DIM_MOVIES_CTES}, {DIM_PEOPLE_CTES.replace(ENTRIES_CTE + ', ', '')}, "
                   f"{REF_GENRES_CTES}, {BRIDGE_MOVIE_GENRES_CTES}, "
                   f"{BRIDGE_MOVIE_CREDITS_CTES.replace(ENTRIES_CTE + ', ', '')}")
_ALL_MARTS_CTES = _ALL_MARTS_CTES.replace(LISTED_CTE + ",", LISTED_CTE + ", " + ENTRIES_CTE + ",", 1)

REFRESH_MARTS = f"""WITH {_ALL_MARTS_CTES}
SELECT 'stg_movies' AS table_name, (SELECT count(*) FROM stg_movies) AS row_count
UNION ALL SELECT 'stg_people', (SELECT count(*) FROM stg_people)
UNION ALL SELECT 'movies_snapshot', (SELECT count(*) FROM movies_snapshot)
UNION ALL SELECT 'people_snapshot', (SELECT count(*) FROM people_snapshot)
UNION ALL SELECT 'dim_movies', (SELECT count(*) FROM dim_movies)
UNION ALL SELECT 'dim_people', (SELECT count(*) FROM dim_people)
UNION ALL SELECT 'ref_genres', (SELECT count(*) FROM ref_genres)
UNION ALL SELECT 'bridge_movie_genres', (SELECT count(*) FROM bridge_movie_genres)
UNION ALL SELECT 'bridge_movie_credits', (SELECT count(*) FROM bridge_movie_credits)"""


def _nn(t: str, c: str) -> str:
    return f"SELECT '{t}', '{c}', 'not_null', (SELECT count(*) FROM {t} WHERE {c} IS NULL)"


def _uq(t: str, c: str) -> str:
    return (f"SELECT '{t}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
            f"GROUP BY {c} HAVING count(*) > 1))")


def _rel(t: str, c: str, p: str, pc: str) -> str:
    return (f"SELECT '{t}', '{c}', 'relationships', (SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
            f"(SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))")


CHECK_SUITE = f"""WITH {_ALL_MARTS_CTES}, checks(table_name, column_name, check_name, failures) AS (
{_nn('dim_movies', 'movie_id')} UNION ALL {_uq('dim_movies', 'movie_id')} UNION ALL {_nn('dim_movies', 'popularity')}
UNION ALL {_nn('dim_people', 'person_id')} UNION ALL {_uq('dim_people', 'person_id')}
UNION ALL {_nn('ref_genres', 'genre_id')} UNION ALL {_uq('ref_genres', 'genre_id')}
UNION ALL {_nn('bridge_movie_genres', 'movie_id')} UNION ALL {_nn('bridge_movie_genres', 'genre_id')}
UNION ALL {_rel('bridge_movie_genres', 'movie_id', 'dim_movies', 'movie_id')}
UNION ALL {_rel('bridge_movie_genres', 'genre_id', 'ref_genres', 'genre_id')}
UNION ALL {_nn('bridge_movie_credits', 'credit_id')} UNION ALL {_uq('bridge_movie_credits', 'credit_id')}
UNION ALL {_nn('bridge_movie_credits', 'movie_id')} UNION ALL {_nn('bridge_movie_credits', 'person_id')}
UNION ALL {_rel('bridge_movie_credits', 'movie_id', 'dim_movies', 'movie_id')}
UNION ALL {_rel('bridge_movie_credits', 'person_id', 'dim_people', 'person_id')})
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM checks"""

INGEST_LOAD = f"""WITH {RAW_MOVIE_GENRES_CTE}, {RAW_GENRES_CTE}, {ENTRIES_CTE}, {RAW_PEOPLE_CTE}, {RAW_CREDITS_CTE},
rm AS ({RAW_MOVIES}),
loads AS (SELECT DISTINCT load_ts AS loaded_at FROM (
  SELECT load_ts FROM listing_records UNION ALL SELECT load_ts FROM detail_responses
  UNION ALL SELECT load_ts FROM credit_responses UNION ALL SELECT load_ts FROM genre_lists)),
counts AS (
  SELECT loaded_at, 'raw_movies' AS table_name, count(*) AS n FROM rm GROUP BY 1
  UNION ALL SELECT loaded_at, 'raw_people', count(*) FROM raw_people GROUP BY 1
  UNION ALL SELECT loaded_at, 'raw_movie_credits', count(*) FROM credit_rows GROUP BY 1
  UNION ALL SELECT loaded_at, 'raw_movie_genres', count(*) FROM raw_movie_genres GROUP BY 1
  UNION ALL SELECT loaded_at, 'raw_genres', count(*) FROM raw_genres GROUP BY 1),
grid AS (SELECT loaded_at, t.table_name FROM loads, (VALUES ('raw_movies'), ('raw_people'), ('raw_movie_credits'),
         ('raw_movie_genres'), ('raw_genres')) t(table_name))
SELECT g.loaded_at, g.table_name, coalesce(c.n, 0) AS row_count,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'updated' ELSE 'failed' END AS status
FROM grid g LEFT JOIN counts c USING (loaded_at, table_name)"""

GUARDED_REPLACE = f"""WITH rm AS ({RAW_MOVIES}) SELECT * FROM rm WHERE loaded_at = (SELECT max(loaded_at) FROM rm)"""

STREAM_RAW_MOVIES = f"""WITH rm AS ({RAW_MOVIES})
SELECT movie_id, title, release_date, original_language, average_rating, rating_count, popularity, adult, budget,
       revenue, runtime, loaded_at FROM rm"""

STREAM_BRIDGE_MOVIE_CREDITS = BRIDGE_MOVIE_CREDITS

REFRESH_ON_ARRIVAL = f"""WITH {DIM_MOVIES_CTES}
SELECT movie_id, title, popularity, average_rating, rating_count, first_popularity, previous_popularity,
       popularity_change_since_first, popularity_change_since_last, average_rating_change_since_last,
       rating_count_change_since_last, loaded_at FROM dim_movies"""

_MART_COLUMNS = {
    "dim_movies": ["movie_id", "title", "original_title", "release_date", "original_language", "adult", "popularity", "average_rating",
                   "rating_count", *[f"{part}_{m}" for part in ("first", "previous") for m in _MOVIE_METRICS],
                   *[f"{m}_change_since_{since}" for since in ("first", "last") for m in _MOVIE_METRICS], "loaded_at"],
    "dim_people": ["person_id", "person_name", "known_for_department", "gender", "popularity", "first_popularity", "previous_popularity",
                   "popularity_change_since_first", "popularity_change_since_last", "loaded_at"],
    "ref_genres": ["genre_id", "genre_name", "loaded_at"],
    "bridge_movie_genres": ["movie_id", "genre_id", "loaded_at"],
    "bridge_movie_credits": ["credit_id", "movie_id", "person_id", "credit_type", "character_name", "department", "job", "cast_order", "loaded_at"],
}
PUBLISHED_MARTS = f"WITH {_ALL_MARTS_CTES} " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {i} AS position, count(*) AS row_count, count({column}) AS filled FROM {table}"
    for table, columns in _MART_COLUMNS.items() for i, column in enumerate(columns, 1))

_LAST_BUT_ONE = "(SELECT max(load_ts) FROM listing_records WHERE load_ts < (SELECT max(load_ts) FROM listing_records))"
WITHDRAW_LOAD = f"""WITH old AS ({DIM_MOVIES}), new AS ({DIM_MOVIES.replace(
    "FROM listing_records", f"FROM listing_records WHERE coalesce(load_ts <> {_LAST_BUT_ONE}, true)", 1)})
SELECT old.movie_id, CASE WHEN new.movie_id IS NULL THEN 'removed' ELSE 'changed' END AS action, new.title, new.popularity,
       new.first_popularity, new.previous_popularity, new.popularity_change_since_last, new.loaded_at
FROM old LEFT JOIN new ON old.movie_id = new.movie_id WHERE old IS DISTINCT FROM new"""

_EDITED = {"title": "title", "original_title": "original_title", "release_date": "CAST(release_date AS VARCHAR)",
           "original_language": "translate(original_language, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
           "adult": "CAST(adult AS VARCHAR)"}
MOVIE_EDITS = f"WITH {LISTED_CTE}, texts AS (" + " UNION ALL ".join(
    f"SELECT movie_id, loaded_at, '{name}' AS field, trim({value}, ' ') AS new_value FROM listed" for name, value in _EDITED.items()) + """),
present AS (SELECT *, lag(new_value) OVER (PARTITION BY movie_id, field ORDER BY loaded_at) AS old_value FROM texts WHERE new_value <> '')
SELECT loaded_at AS edited_at, movie_id, field, old_value, new_value FROM present WHERE old_value <> new_value"""

LISTING_RETENTION = f"""WITH {LISTED_CTE}, loads AS (SELECT DISTINCT loaded_at FROM listed),
entered AS (SELECT movie_id, min(loaded_at) AS cohort FROM listed GROUP BY movie_id),
started AS (SELECT e.cohort, e.movie_id, l.popularity AS p FROM entered e JOIN listed l ON l.movie_id = e.movie_id AND l.loaded_at = e.cohort)
SELECT s.cohort, t.loaded_at, CAST((SELECT count(*) FROM loads x WHERE x.loaded_at > s.cohort AND x.loaded_at <= t.loaded_at) AS INT) AS loads_since,
       count(*) AS cohort_size, count(l.movie_id) AS still_listed,
       sum(l.popularity) FILTER (s.p IS NOT NULL) / nullif(sum(s.p) FILTER (l.popularity IS NOT NULL), 0) AS popularity_ratio
FROM started s JOIN loads t ON t.loaded_at >= s.cohort LEFT JOIN listed l ON l.movie_id = s.movie_id AND l.loaded_at = t.loaded_at
GROUP BY s.cohort, t.loaded_at"""
