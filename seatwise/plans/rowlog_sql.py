"""Reference SQL (DuckDB dialect) for the row-log jobs, over views named after
the input tables.  Tests run these next to the Spark jobs and compare."""

# Whitespace as Python's str.isspace() defines it.
_WS = ("' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)"
       " || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)"
       " || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)"
       " || chr(8239) || chr(8287) || chr(12288)")


def _count(col: str) -> str:
    s = f"trim({col}, {_WS})"
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"AND regexp_replace(regexp_extract({s}, '\\.([0-9]+)$', 1), '0', '', 'g') = '' "
            f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")


_RATIO = "CASE WHEN quota > 0 AND applicants IS NOT NULL THEN round_even(applicants::DOUBLE / quota * 100, 0) / 100 END"
_CHANCE = ("CASE WHEN quota > 0 AND applicants > 0 THEN "
           "round_even(least(quota::DOUBLE / applicants * 100, 100.0) * 100, 0) / 100 END")
_BAND = ("CASE WHEN ratio <= 5 THEN 'Relatif rendah' WHEN ratio <= 10 THEN 'Sedang' "
         "WHEN ratio <= 20 THEN 'Tinggi' WHEN ratio > 20 THEN 'Sangat tinggi' END")

_DISTINCT = "distinct_rows AS (SELECT DISTINCT * FROM scraped_rows)"
_COERCED = (f"coerced AS (SELECT run_id, seq, {_count('workdays')} AS workdays, {_count('quota')} AS quota, "
            f"{_count('applicants')} AS applicants, {_count('attempts')} AS attempts FROM distinct_rows)")

COERCE_COUNTS_SQL = f"WITH {_DISTINCT}, {_COERCED} SELECT * FROM coerced"

COMPETITION_RATIO_SQL = (f"WITH {_DISTINCT}, {_COERCED} "
                         f"SELECT run_id, seq, quota, applicants, {_RATIO} AS ratio FROM coerced")

ACCEPTANCE_CHANCE_SQL = f"WITH {_DISTINCT}, {_COERCED} SELECT run_id, seq, {_CHANCE} AS chance_pct FROM coerced"

COMPETITION_BAND_SQL = (f"WITH {_DISTINCT}, {_COERCED}, r AS (SELECT run_id, seq, {_RATIO} AS ratio FROM coerced) "
                        f"SELECT run_id, seq, ratio, {_BAND} AS band FROM r")

_DEDUP_COLS = "run_id, url, seq, title, status, quota, applicants, error"
DEDUP_FIRST_SQL = (f"WITH {_DISTINCT} SELECT {_DEDUP_COLS} FROM distinct_rows "
                   "QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY seq) = 1")
DEDUP_LAST_SQL = (f"WITH {_DISTINCT} SELECT {_DEDUP_COLS} FROM distinct_rows "
                  "QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY seq DESC) = 1")

_FINAL = ("final AS (SELECT * FROM distinct_rows "
          "QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY seq DESC) = 1)")
_SCORED = (f"typed AS (SELECT * REPLACE ({_count('workdays')} AS workdays, {_count('quota')} AS quota, "
           f"{_count('applicants')} AS applicants, {_count('attempts')} AS attempts) FROM final), "
           f"scored0 AS (SELECT *, {_RATIO} AS ratio, {_CHANCE} AS chance_pct FROM typed), "
           f"scored AS (SELECT *, {_BAND} AS band FROM scored0)")
_STAMPS = ("stamps AS (SELECT r.run_id, s.city AS search_city, s.city_id AS search_city_id, "
           "date_trunc('second', r.scraped_at) AS scraped_at FROM runs r LEFT JOIN searches s USING (search_id))")
_RANKED = ("ranked AS (SELECT s.*, t.search_city, t.search_city_id, t.scraped_at, row_number() OVER ("
           "PARTITION BY s.run_id ORDER BY s.ratio ASC NULLS LAST, s.applicants ASC NULLS LAST, "
           "s.title ASC NULLS LAST, s.seq ASC) AS rank FROM scored s LEFT JOIN stamps t USING (run_id))")
_BASE = f"WITH {_DISTINCT}, {_FINAL}, {_SCORED}, {_STAMPS}, {_RANKED}"
_RESULT_COLS = ("run_id, rank, title, organizer, location, address, education, programs, workdays, days_off, "
                "quota, applicants, description, qualification, skills, url, status, attempts, error, ratio, "
                "chance_pct, band, search_city, search_city_id, scraped_at")

RANK_ROW_LOG_SQL = f"{_BASE} SELECT {_RESULT_COLS} FROM ranked"
RANK_LISTINGS_SQL = f"{_BASE} SELECT run_id, url, rank FROM ranked"
RECOMMENDATION_VIEW_SQL = (f"{_BASE} SELECT run_id, rank, title, organizer, location, quota, applicants, ratio, "
                           "chance_pct, band, programs, education, url FROM ranked")
TOP_OPPORTUNITIES_SQL = (f"{_BASE} SELECT run_id, rank, title, location, quota, applicants, ratio, band, status "
                         "FROM ranked WHERE rank <= 10")
MOST_APPLICANTS_SQL = (f"WITH {_DISTINCT}, {_FINAL} SELECT run_id, url, {_count('applicants')} AS applicants, "
                       f"row_number() OVER (PARTITION BY run_id ORDER BY {_count('applicants')} DESC NULLS LAST, "
                       "url ASC) AS position FROM final")
RUN_SUMMARY_SQL = (f"WITH {_DISTINCT}, {_FINAL}, rec AS (SELECT run_id, count(*) AS records, "
                   "count(DISTINCT url) AS distinct_urls FROM distinct_rows GROUP BY run_id), "
                   "fin AS (SELECT run_id, count(*) FILTER (WHERE status = 'Berhasil') AS successes, "
                   "count(*) FILTER (WHERE status = 'Gagal') AS failures FROM final GROUP BY run_id) "
                   "SELECT rec.run_id, records, distinct_urls, successes, failures FROM rec JOIN fin USING (run_id)")
BAND_DISTRIBUTION_SQL = (f"{_BASE} SELECT run_id, count(*) FILTER (WHERE band = 'Relatif rendah') AS low, "
                         "count(*) FILTER (WHERE band = 'Sedang') AS medium, "
                         "count(*) FILTER (WHERE band = 'Tinggi') AS high, "
                         "count(*) FILTER (WHERE band = 'Sangat tinggi') AS very_high, "
                         "count(*) FILTER (WHERE band IS NULL) AS unscored FROM ranked GROUP BY run_id")
STAMP_RUNS_SQL = f"WITH {_STAMPS} SELECT run_id, search_city, search_city_id, scraped_at FROM stamps"

_CURRENT = ("cur AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY url "
            "ORDER BY scraped_at DESC, run_id DESC) = 1)")
LEAST_CONTESTED_BY_CITY_SQL = (
    f"{_BASE}, {_CURRENT}, c AS (SELECT *, row_number() OVER (PARTITION BY search_city ORDER BY "
    "ratio ASC NULLS LAST, applicants ASC NULLS LAST, title ASC NULLS LAST, url ASC) AS city_rank FROM cur) "
    "SELECT search_city, city_rank, url, title, location, quota, applicants, ratio, chance_pct, band, status, "
    "scraped_at FROM c WHERE city_rank <= 10")
ZERO_APPLICANT_OPENINGS_SQL = (f"{_BASE}, {_CURRENT} SELECT url, location, title, quota, scraped_at AS seen_at "
                               "FROM cur WHERE applicants = 0 AND quota > 0 AND status = 'Berhasil'")
LISTING_HISTORY_SQL = (
    f"{_BASE} SELECT url, count(DISTINCT run_id) AS runs, min(scraped_at) AS first_seen, "
    "max(scraped_at) AS last_seen, arg_min_null(applicants, (scraped_at, run_id)) AS first_applicants, "
    "arg_max_null(applicants, (scraped_at, run_id)) AS last_applicants, max(quota) AS max_quota "
    "FROM ranked GROUP BY url")
API_CALLS_SQL = (
    "SELECT event_id, run_id, seq, direction, method, url, nullif(post_data, '') AS post_data, status "
    "FROM network_log WHERE resource_type IN ('fetch', 'xhr') AND (direction = 'request' OR "
    "regexp_matches(lower(url), 'lowongan|vacancy|internship|magang|search|page|pagination'))")

# Runs of whitespace (str.isspace) as an RE2 class.
_WS_CLASS = "'[\\t\\n\\x0b\\x0c\\r \\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+'"


def _norm(col: str) -> str:
    return f"nullif(trim(regexp_replace({col}, {_WS_CLASS}, ' ', 'g')), '')"


CITY_COMPETITION_SQL = (
    f"{_BASE}, {_CURRENT} SELECT {_norm('location')} AS location, count(*) AS listings, "
    "coalesce(sum(quota), 0)::BIGINT AS seats, coalesce(sum(applicants), 0)::BIGINT AS applicants, "
    "count(*) FILTER (WHERE applicants = 0) AS no_applicants, "
    "count(*) FILTER (WHERE band = 'Relatif rendah') AS low, count(*) FILTER (WHERE band = 'Sedang') AS medium, "
    "count(*) FILTER (WHERE band = 'Tinggi') AS high, count(*) FILTER (WHERE band = 'Sangat tinggi') AS very_high, "
    f"count(*) FILTER (WHERE band IS NULL) AS unscored FROM cur GROUP BY {_norm('location')}")

LEVEL_DEMAND_SQL = (
    f"{_BASE}, {_CURRENT}, lv AS (SELECT unnest(['Diploma', 'Sarjana', 'Profesi']) AS level), "
    "hits AS (SELECT lv.level, cur.* FROM cur JOIN lv ON regexp_matches(cur.education, '(?i)\\b' || lv.level || '\\b')) "
    "SELECT level, count(*) AS listings, coalesce(sum(quota), 0)::BIGINT AS seats, "
    "coalesce(sum(applicants), 0)::BIGINT AS applicants, count(ratio) AS scored, "
    "count(*) FILTER (WHERE band = 'Relatif rendah') / nullif(count(ratio), 0) AS low_share FROM hits GROUP BY level")

PROGRAM_DEMAND_SQL = (
    f"{_BASE}, {_CURRENT}, parts AS (SELECT url, quota, applicants, "
    f"unnest(string_split(coalesce(regexp_replace({_norm('programs')}, '^[: ]+', ''), ''), ',')) AS part FROM cur), "
    f"labels AS (SELECT url, quota, applicants, {_norm('part')} AS label FROM parts), "
    "per AS (SELECT url, lower(upper(label)) AS k, min(label) AS label, any_value(quota) AS quota, "
    "any_value(applicants) AS applicants FROM labels WHERE label IS NOT NULL GROUP BY url, lower(upper(label))) "
    "SELECT min(label) AS program, count(*) AS listings, coalesce(sum(quota), 0)::BIGINT AS seats, "
    "coalesce(sum(applicants), 0)::BIGINT AS applicants, "
    "sum(applicants) FILTER (WHERE quota > 0 AND applicants IS NOT NULL)::DOUBLE / "
    "sum(quota) FILTER (WHERE quota > 0 AND applicants IS NOT NULL) AS applicants_per_seat FROM per GROUP BY k")

QUOTA_CHANGES_SQL = (
    f"{_BASE}, s AS (SELECT url, run_id, quota, lag(run_id) OVER w AS from_run, lag(quota) OVER w AS old_quota "
    "FROM ranked WHERE quota IS NOT NULL WINDOW w AS (PARTITION BY url ORDER BY scraped_at, run_id)) "
    "SELECT url, from_run, run_id AS to_run, old_quota, quota AS new_quota FROM s "
    "WHERE from_run IS NOT NULL AND old_quota <> quota")

APPLICANT_GROWTH_SQL = (
    f"{_BASE}, s AS (SELECT url, run_id, applicants, scraped_at, lag(run_id) OVER w AS from_run, "
    "lag(applicants) OVER w AS prev_a, lag(scraped_at) OVER w AS prev_at FROM ranked "
    "WINDOW w AS (PARTITION BY url ORDER BY scraped_at, run_id)), "
    "d AS (SELECT url, from_run, run_id AS to_run, epoch_us(scraped_at - prev_at) / 86400e6 AS days, "
    "applicants - prev_a AS delta FROM s WHERE from_run IS NOT NULL AND applicants IS NOT NULL AND prev_a IS NOT NULL) "
    "SELECT url, from_run, to_run, days, delta, CASE WHEN days <> 0 THEN delta / days END AS per_day FROM d")

VALIDATE_SEARCHES_SQL = (
    "SELECT search_id, list_filter([CASE WHEN city IS NULL OR regexp_full_match(city, "
    f"{_WS_CLASS[:-2]}*') THEN 'city_blank' END, "
    "CASE WHEN city_id IS NULL OR NOT regexp_full_match(city_id, "
    "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'city_id_invalid' END, "
    "CASE WHEN programs IS NULL OR len(programs) = 0 THEN 'programs_empty' END, "
    "CASE WHEN len(list_filter(programs, lambda p: p.id IS NULL OR p.id = '' OR p.label IS NULL OR p.label = '')) > 0 "
    "THEN 'program_incomplete' END], lambda x: x IS NOT NULL) AS errors FROM searches")
VALIDATE_SEARCHES_SQL = f"SELECT search_id, errors, len(errors) = 0 AS valid FROM ({VALIDATE_SEARCHES_SQL})"

CURRENT_LISTINGS_SQL = f"{_BASE}, {_CURRENT} SELECT * FROM cur"
