"""Reference SQL (DuckDB dialect) stating what jobs return.

Each text reads the landed tables as views under their own names
(``postings``, ``gazetteer``, ``city_population``, ``feed_pages``,
``run_log``) and restates a job's result directly from its definition,
written independently of the Spark plans (plain windows and joins where the
Spark job avoids them for scale), so tests can compare the two.
"""

from __future__ import annotations

# Shared definitions: parsed gazetteer, cleaned jobs and cleaned population.
_SETTLEMENT = "'(?i)(city|town|village|municipality)'"
_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_DATE = ("CASE WHEN regexp_full_match({x}, "
         "'(\\d{{4}}-\\d{{2}}-\\d{{2}})([T ](\\d{{2}}:\\d{{2}}:\\d{{2}})(Z|[+-]\\d{{2}}:\\d{{2}})?)?') "
         "THEN TRY_CAST(regexp_extract({x}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) || ' ' || "
         "coalesce(nullif(regexp_extract({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ](\\d{{2}}:\\d{{2}}:\\d{{2}})', 1), ''), "
         "'00:00:00') AS TIMESTAMP) END")
_LK = "trim(lower({x}), ' \t\n\r')"
_TRIAGE = ("CASE WHEN {x} IS NULL OR upper({x}) IN ('NA', 'NONE') THEN 'missing' "
           "WHEN contains(lower({x}), 'remote') THEN 'remote' ELSE 'lookup' END")
_WORDS = "regexp_extract_all(lower({x}), '[\\p{{L}}\\p{{Nd}}\\p{{M}}]+')"
_OPENINGS = """
        WITH page AS (SELECT * FROM feed_pages WHERE search_query = 'data engineer'
                      AND location_param IS NULL AND status_code = 200),
        sighting AS (
          SELECT id, remote, fetched_at, fetch_id, page, 0 AS place FROM postings
          UNION ALL
          SELECT r.id, r.remote, fetched_at, fetch_id, page, place FROM (
            SELECT unnest(results) AS r, generate_subscripts(results, 1) AS place, * FROM page)),
        job AS (
          SELECT id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
                 CAST(nullif(arg_max(coalesce(CAST(remote AS VARCHAR), '-'),
                                     (fetched_at, fetch_id, page, place)), '-') AS BOOLEAN) AS remote
          FROM sighting WHERE id <> '' GROUP BY id),
        ending AS (SELECT fetch_id, min(page) AS last_page FROM page WHERE next IS NULL GROUP BY 1),
        whole_read AS (
          SELECT fetch_id, min(fetched_at) AS began FROM page JOIN ending USING (fetch_id)
          GROUP BY fetch_id, last_page
          HAVING count(DISTINCT page) FILTER (WHERE page BETWEEN 1 AND last_page) = last_page),
        opening AS (
          SELECT id, first_seen, last_seen, remote,
                 (SELECT min(began) FROM whole_read WHERE began > last_seen) AS ended_at FROM job)
"""

BASE = f"""
WITH gparts AS (
  SELECT query, address,
         list_transform(string_split(address, ','), lambda p: {_STRIP.format(x='p')}) AS parts
  FROM gazetteer
), gaz AS (
  SELECT query, address,
    CASE WHEN len(parts) > 2 AND regexp_matches(parts[-3], {_SETTLEMENT}) THEN parts[-3]
         WHEN len(parts) > 2 AND regexp_matches(parts[-2], {_SETTLEMENT}) THEN parts[-2]
         ELSE parts[1] END AS city,
    parts[-1] AS country
  FROM gparts
), keyed AS (
  SELECT *, lower(role) AS job_title FROM postings WHERE role IS NOT NULL
), latest AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY id, job_title
                             ORDER BY fetched_at DESC, fetch_id DESC, page DESC) = 1
), triaged AS (
  SELECT *, {_TRIAGE.format(x='location')} AS triage FROM latest
), clean_jobs AS (
  SELECT t.id AS job_id, t.job_title, lower(t.company_name) AS company_name,
         lower(t.company_num_employees) AS company_num_employees,
         lower(t.employment_type) AS employment_type, lower(t.location) AS job_location,
         t.remote, t.logo, t.url, lower(t.text) AS job_description,
         {_DATE.format(x='t.date_posted')} AS date_posted,
         list_transform(t.keywords, lambda k: lower(k)) AS keywords, lower(t.source) AS source,
         lower(g.city) AS resolved_city, lower(g.country) AS resolved_country,
         CASE WHEN t.triage <> 'lookup' THEN t.triage
              WHEN g.query IS NOT NULL THEN 'resolved' ELSE 'unknown' END AS location_status
  FROM triaged t
  LEFT JOIN gaz g ON t.triage = 'lookup' AND g.query = {_LK.format(x='t.location')}
), clean_population AS (
  SELECT c.population, c.pop2024, c.pop2023, lower(c.city) AS city,
         lower(c.country) AS country, c.growthRate AS growthrate, lower(c.type) AS type,
         c.rank, lower(c.city || ', ' || c.country) AS location,
         lower(g.city) AS resolved_city, lower(g.country) AS resolved_country
  FROM city_population c
  JOIN gaz g ON g.query = {_LK.format(x="(c.city || ', ' || c.country)")}
), serving_jobs AS (
  SELECT date_posted, job_id, remote, resolved_city AS city, resolved_country AS country,
         company_name, employment_type, job_title, job_description, job_location, keywords
  FROM clean_jobs
), serving_population AS (
  SELECT population, pop2024, pop2023, resolved_city AS city, resolved_country AS country,
         growthrate, type, rank
  FROM clean_population
), replica_jobs AS (
  SELECT date_posted, job_id, remote, company_name, employment_type, job_title,
         job_description, resolved_city AS job_location, keywords
  FROM clean_jobs
), replica_population AS (
  SELECT population, pop2024, pop2023, resolved_city AS city, country, growthrate, type, rank
  FROM clean_population
), largest AS (
  SELECT resolved_city, resolved_country, rank, population FROM clean_population
  QUALIFY row_number() OVER (PARTITION BY resolved_city, resolved_country
                             ORDER BY population DESC, rank) = 1
), yearly AS (
  SELECT *, CASE
      WHEN year(date_posted) * 12 + month(date_posted) BETWEEN 2023 * 12 + 6 AND 2024 * 12 + 6
        THEN 'current_year'
      WHEN year(date_posted) * 12 + month(date_posted) BETWEEN 2022 * 12 + 6 AND 2023 * 12 + 6
        THEN 'last_year' END AS yr,
    concat_ws('', CAST(year(date_posted) AS VARCHAR), '-', CAST(month(date_posted) AS VARCHAR))
      AS job_year_month
  FROM clean_jobs
), yearly_legacy AS (
  SELECT *, CASE WHEN job_year_month >= '2023-6' AND job_year_month <= '2024-6' THEN 'current_year'
                 WHEN job_year_month >= '2022-6' AND job_year_month <= '2023-6' THEN 'last_year'
                 ELSE 'null' END AS bucket
  FROM yearly
)
"""

_QUERIES = {
    "clean_jobs": "SELECT * FROM clean_jobs",
    "clean_population": "SELECT * FROM clean_population",
    "serving_jobs": "SELECT * FROM serving_jobs",
    "serving_population": "SELECT * FROM serving_population",
    "replica_jobs": "SELECT * FROM replica_jobs",
    "replica_population": "SELECT * FROM replica_population",
    "largest_per_city": "SELECT * FROM largest",
    "jobs_per_location": """
        SELECT p.population, p.pop2024, p.pop2023, p.city, p.country, p.growthrate, p.type,
               p.rank, count(*) AS num_of_jobs
        FROM serving_jobs j JOIN serving_population p ON j.city = p.city AND j.country = p.country
        GROUP BY ALL""",
    "join_city_country": """
        SELECT j.job_id, j.job_title, p.city, p.country, p.rank, p.population
        FROM serving_jobs j JOIN serving_population p ON j.city = p.city AND j.country = p.country""",
    "join_city": """
        SELECT j.job_id, j.job_title, p.city, p.country, p.rank, p.population
        FROM replica_jobs j JOIN replica_population p ON j.job_location = p.city""",
    "city_with_most_jobs": """
        SELECT p.city, p.rank, count(*) AS num_of_job
        FROM serving_jobs j JOIN serving_population p ON j.city = p.city AND j.country = p.country
        WHERE p.rank <= 10 GROUP BY p.city, p.rank""",
    "self_join_city": """
        WITH m AS (SELECT j.job_id, p.city, p.rank FROM replica_jobs j
                   JOIN replica_population p ON j.job_location = p.city)
        SELECT a.city, a.rank, count(*) AS num_of_job
        FROM m a JOIN m b ON a.city = b.city GROUP BY a.city, a.rank""",
    "city_with_most_jobs_legacy": """
        WITH m AS (SELECT j.job_id, p.city, p.rank FROM replica_jobs j
                   JOIN replica_population p ON j.job_location = p.city)
        SELECT a.city, a.rank, count(*) AS num_of_job
        FROM m a JOIN m b ON a.city = b.city WHERE a.rank <= 10 GROUP BY a.city, a.rank""",
    "city_job_counts": """
        SELECT j.city, j.country, count(*) AS num_of_job FROM serving_jobs j
        WHERE EXISTS (SELECT 1 FROM serving_population p
                      WHERE p.city = j.city AND p.country = j.country)
        GROUP BY j.city, j.country""",
    "city_job_counts_legacy": """
        WITH m AS (SELECT j.job_id, p.city, p.rank FROM replica_jobs j
                   JOIN replica_population p ON j.job_location = p.city)
        SELECT a.city, count(*) AS num_of_job FROM m a JOIN m b ON a.city = b.city
        GROUP BY a.city""",
    "common_employment_type":
        "SELECT employment_type, count(*) AS num_of_job FROM clean_jobs GROUP BY 1",
    "job_location_type": """
        SELECT CASE WHEN remote THEN 'remote work' WHEN NOT remote THEN 'office work' END
               AS work_location, count(*) AS num_of_job FROM clean_jobs GROUP BY 1""",
    "job_yearly_comparison": """
        SELECT year(date_posted) AS job_post_year, month(date_posted) AS job_post_month, yr,
               count(*) OVER (PARTITION BY yr) AS num_of_yearly_job FROM yearly""",
    "job_yearly_comparison_legacy": """
        SELECT year(date_posted) AS job_post_year, month(date_posted) AS yr,
               count(*) OVER (PARTITION BY bucket) AS num_of_yearly_job FROM yearly_legacy""",
    "label_year_bucket": "SELECT job_id, job_title, date_posted, yr FROM yearly",
    "label_year_bucket_legacy":
        "SELECT job_id, job_title, job_year_month, bucket AS yr FROM yearly_legacy",
    "partition_count": """
        SELECT job_id, job_title, yr, count(*) OVER (PARTITION BY yr) AS bucket_total
        FROM yearly""",
    "label_work_mode": """
        SELECT job_id, job_title,
               CASE WHEN remote THEN 'remote work' WHEN NOT remote THEN 'office work' END
               AS work_location FROM clean_jobs""",
    "date_parts": """
        SELECT job_id, job_title, year(date_posted) AS job_post_year,
               month(date_posted) AS job_post_month FROM clean_jobs""",
    "concat_keys": "SELECT job_id, job_title, job_year_month FROM yearly",
    "running_count": """
        SELECT employment_type, date_posted, job_id, job_title,
               count(*) OVER (PARTITION BY employment_type
                              ORDER BY date_posted ASC NULLS LAST, job_id, job_title
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
        FROM clean_jobs""",
    "remote_trend": """
        WITH m AS (
          SELECT year(date_posted) AS year, month(date_posted) AS month, count(*) AS total,
                 count(*) FILTER (WHERE remote) AS remote
          FROM clean_jobs WHERE date_posted IS NOT NULL GROUP BY 1, 2)
        SELECT year, month, total, remote, remote / total AS share,
               remote / total - lag(remote / total) OVER (ORDER BY year, month) AS change
        FROM m""",
    "common_roles": """
        SELECT job_title, count(*) AS num_of_job FROM clean_jobs GROUP BY 1
        ORDER BY num_of_job DESC, job_title LIMIT 10""",
    "top_cities_population": """
        WITH c AS (SELECT resolved_city, resolved_country, count(*) AS num_of_job
                   FROM clean_jobs WHERE location_status = 'resolved' GROUP BY 1, 2
                   ORDER BY num_of_job DESC, resolved_city, resolved_country LIMIT 10)
        SELECT c.resolved_city AS city, c.resolved_country AS country, c.num_of_job,
               l.population
        FROM c LEFT JOIN largest l USING (resolved_city, resolved_country)""",
    "jobs_per_capita": """
        WITH c AS (SELECT resolved_city, resolved_country, count(*) AS num_of_job
                   FROM clean_jobs WHERE location_status = 'resolved' GROUP BY 1, 2)
        SELECT c.resolved_city AS city, c.resolved_country AS country, c.num_of_job,
               l.population, c.num_of_job * 1000000.0 / l.population AS jobs_per_million
        FROM c JOIN largest l USING (resolved_city, resolved_country)""",
    "group_count": """
        SELECT resolved_city, resolved_country, count(*) AS num_rows, count(job_id) AS num_ids
        FROM clean_jobs GROUP BY 1, 2""",
    "group_max": """
        SELECT employment_type, max(date_posted) AS max_date_posted FROM clean_jobs GROUP BY 1""",
    "filter_has_location": """
        SELECT job_id, job_title, job_location FROM clean_jobs
        WHERE job_location IS NOT NULL AND job_location <> 'none'""",
    "filter_resolved": """
        SELECT job_id, job_title, location_status, resolved_city, resolved_country
        FROM clean_jobs WHERE location_status <> 'unknown'""",
    "filter_onsite": """
        SELECT id, fetch_id, location FROM postings
        WHERE remote = false AND location IS NOT NULL AND NOT contains(lower(location), 'remote')""",
    "top_by_stored_rank":
        "SELECT rank, city, country, population FROM serving_population WHERE rank <= 10",
    "triage_location": f"""
        SELECT DISTINCT location, {_TRIAGE.format(x='location')} AS location_status
        FROM postings""",
    "gazetteer_lookup": f"""
        SELECT d.location, g.address FROM (SELECT DISTINCT location FROM postings
            WHERE location IS NOT NULL AND {_TRIAGE.format(x='location')} = 'lookup') d
        LEFT JOIN gaz g ON g.query = {_LK.format(x='d.location')}""",
    "parse_address": "SELECT query, city, country FROM gaz",
    "string_tests": f"""
        SELECT query, CAST(len(string_split(address, ',')) AS INTEGER) AS n_parts,
               parts[1] AS first_part, parts[-1] AS last_part,
               list_bool_or(list_transform(parts, lambda p: regexp_matches(p, {_SETTLEMENT})))
                 AS has_keyword
        FROM gparts""",
    "location_map": f"""
        SELECT d.job_location,
               CASE WHEN {_TRIAGE.format(x='d.job_location')} <> 'lookup'
                      THEN {_TRIAGE.format(x='d.job_location')}
                    WHEN g.query IS NOT NULL THEN 'resolved' ELSE 'unknown' END AS location_status,
               CASE WHEN {_TRIAGE.format(x='d.job_location')} = 'lookup' THEN lower(g.city) END
                 AS resolved_city,
               CASE WHEN {_TRIAGE.format(x='d.job_location')} = 'lookup' THEN lower(g.country) END
                 AS resolved_country
        FROM (SELECT DISTINCT lower(location) AS job_location FROM postings
              WHERE location IS NOT NULL) d
        LEFT JOIN gaz g ON g.query = {_LK.format(x='d.job_location')}""",
    "unresolved_locations": f"""
        SELECT 'posting' AS origin, {_LK.format(x='location')} AS location, count(*) AS num_rows
        FROM postings WHERE {_TRIAGE.format(x='location')} = 'lookup'
          AND {_LK.format(x='location')} NOT IN (SELECT query FROM gaz)
        GROUP BY 2
        UNION ALL
        SELECT 'population', {_LK.format(x="(city || ', ' || country)")}, count(*)
        FROM city_population
        WHERE {_LK.format(x="(city || ', ' || country)")} NOT IN (SELECT query FROM gaz)
        GROUP BY 2""",
    "parse_timestamp": f"""
        SELECT DISTINCT date_posted, {_DATE.format(x='date_posted')} AS parsed FROM postings""",
    "dedupe_by_key": """
        SELECT id, fetch_id, page, fetched_at, role, location FROM postings
        QUALIFY row_number() OVER (PARTITION BY id
                                   ORDER BY fetched_at DESC, fetch_id DESC, page DESC) = 1""",
    "high_water_mark": "SELECT max(fetched_at) AS max_fetched_at FROM postings",
    "next_run_id": """
        SELECT n.pipeline_name, coalesce(max(r.run_id), 0) + 1 AS next_run_id
        FROM (VALUES ('jobs_etl'), ('jobs_replicate'), ('population_prep'), ('backfill'))
             n(pipeline_name)
        LEFT JOIN run_log r USING (pipeline_name) GROUP BY 1""",
    "run_history": """
        SELECT pipeline_name, run_id,
               min(timestamp) FILTER (WHERE status = 'start') AS started_at,
               max(timestamp) FILTER (WHERE status IN ('success', 'fail')) AS ended_at,
               coalesce(arg_max(status, (timestamp, status = 'fail'))
                          FILTER (WHERE status IN ('success', 'fail')), 'running')
                 AS final_status,
               count(*) FILTER (WHERE status = 'start') AS num_starts
        FROM run_log GROUP BY 1, 2""",
    "join_location_map": f"""
        SELECT p.id, p.fetch_id, p.location,
               CASE WHEN p.location IS NULL THEN NULL
                    WHEN {_TRIAGE.format(x='p.location')} <> 'lookup'
                      THEN {_TRIAGE.format(x='p.location')}
                    WHEN g.query IS NOT NULL THEN 'resolved' ELSE 'unknown' END AS location_status,
               lower(g.city) AS resolved_city, lower(g.country) AS resolved_country
        FROM postings p LEFT JOIN gaz g
          ON {_TRIAGE.format(x='p.location')} = 'lookup' AND g.query = {_LK.format(x='p.location')}""",
    "validate_postings": f"""
        SELECT DISTINCT * FROM (SELECT id, fetch_id, page, CASE
            WHEN role IS NULL OR regexp_full_match(role, '\\s*') THEN 'no_role'
            WHEN date_posted IS NULL OR date_posted = '' THEN 'no_date'
            WHEN {_DATE.format(x='date_posted')} IS NULL THEN 'bad_date'
            WHEN url IS NULL THEN 'no_url' END AS reason
        FROM postings) WHERE reason IS NOT NULL""",
    "flatten_results": """
        SELECT page_id, CAST(u.pos AS INTEGER) AS position, next IS NOT NULL AS has_more,
               u.r.id, u.r.role, u.r.company_name, u.r.company_num_employees,
               u.r.employment_type, u.r.location, u.r.remote, u.r.logo, u.r.url, u.r.text,
               u.r.date_posted, u.r.keywords, u.r.source
        FROM feed_pages, LATERAL (SELECT unnest(results) AS r,
                                         generate_subscripts(results, 1) AS pos) u
        WHERE results IS NOT NULL""",
    "approx_top_locations": """
        SELECT location, count(*) AS est_count FROM postings WHERE location IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM postings)""",
    "rename_columns": """
        SELECT id AS job_id, role AS job_title, company_name, company_num_employees,
               employment_type, location AS job_location, remote, logo, url,
               text AS job_description, date_posted, keywords, source, fetch_id, page, fetched_at
        FROM postings""",
    "conform_schema": f"""
        SELECT id AS job_id, role AS job_title, company_name, company_num_employees,
               employment_type, location AS job_location, remote, logo, url,
               text AS job_description, {_DATE.format(x='date_posted')} AS date_posted,
               keywords, source, NULL::VARCHAR AS resolved_city, NULL::VARCHAR AS resolved_country,
               NULL::VARCHAR AS location_status
        FROM postings""",
    "lowercase_values": """
        SELECT id, lower(role), lower(company_name), lower(company_num_employees),
               lower(employment_type), lower(location), remote, logo, url, lower(text),
               lower(date_posted), list_transform(keywords, lambda k: lower(k)), lower(source)
        FROM postings""",
    "lowercase_values_legacy": """
        SELECT lower(coalesce(id, 'None')), lower(coalesce(role, 'None')),
               lower(coalesce(company_name, 'None')),
               lower(coalesce(company_num_employees, 'None')),
               lower(coalesce(employment_type, 'None')), lower(coalesce(location, 'None')),
               lower(coalesce(CAST(remote AS VARCHAR), 'None')), lower(coalesce(logo, 'None')),
               lower(coalesce(url, 'None')), lower(coalesce(text, 'None')),
               lower(coalesce(date_posted, 'None')),
               lower(CASE WHEN keywords IS NULL THEN 'None' ELSE '[' || array_to_string(
                   list_transform(keywords, lambda k: CASE WHEN k IS NULL THEN 'None'
                       WHEN contains(k, chr(39)) AND NOT contains(k, chr(34))
                         THEN chr(34) || k || chr(34)
                       ELSE chr(39) || replace(k, chr(39), chr(92) || chr(39)) || chr(39) END),
                   ', ') || ']' END),
               lower(coalesce(source, 'None'))
        FROM postings""",
    "clean_population_by_city": f"""
        SELECT c.population, c.pop2024, c.pop2023, lower(g.city) AS city,
               lower(g.country) AS country, c.growthRate AS growthrate, lower(c.type) AS type,
               c.rank
        FROM city_population c JOIN gaz g ON g.query = {_LK.format(x='c.city')}""",
    "join_map_population": f"""
        WITH m AS (
          SELECT DISTINCT lower(location) AS job_location FROM postings
          WHERE location IS NOT NULL AND {_TRIAGE.format(x='location')} = 'lookup'),
        r AS (
          SELECT m.job_location, lower(g.city) AS resolved_city,
                 lower(g.country) AS resolved_country
          FROM m JOIN gaz g ON g.query = {_LK.format(x='m.job_location')})
        SELECT r.job_location, r.resolved_city, r.resolved_country, p.rank, p.population
        FROM r LEFT JOIN clean_population p
          ON p.resolved_city = r.resolved_city AND p.resolved_country = r.resolved_country""",
    "order_by": """
        WITH r AS (
          SELECT p.population, p.rank, count(*) AS num_of_jobs
          FROM serving_jobs j JOIN serving_population p
            ON j.city = p.city AND j.country = p.country
          GROUP BY ALL)
        SELECT rank, population, num_of_jobs,
               row_number() OVER (ORDER BY population, num_of_jobs DESC, rank) AS position
        FROM r""",
    "employment_timeline": """
        SELECT year(date_posted) AS job_post_year, month(date_posted) AS job_post_month,
               employment_type, job_id, job_title FROM clean_jobs""",
    "feed_search": """
        SELECT id, role, location, text, fetch_id, page, fetched_at FROM postings
        WHERE contains(lower(role), 'data engineer') OR contains(lower(text), 'data engineer')""",
    "extract_incremental": "SELECT id, fetch_id, page, fetched_at FROM postings",
    "union_pages": """
        SELECT id, role, location, fetch_id, NULL::BIGINT AS page_id FROM postings
        UNION ALL
        SELECT u.r.id, u.r.role, u.r.location, NULL, page_id
        FROM feed_pages, LATERAL (SELECT unnest(results) AS r) u
        WHERE results IS NOT NULL""",
    "run_health": """
        WITH h AS (
          SELECT pipeline_name, run_id,
                 min(timestamp) FILTER (WHERE status = 'start') AS started_at,
                 max(timestamp) FILTER (WHERE status IN ('success', 'fail')) AS ended_at,
                 coalesce(arg_max(status, (timestamp, status = 'fail'))
                            FILTER (WHERE status IN ('success', 'fail')), 'running') AS final_status
          FROM run_log GROUP BY 1, 2)
        SELECT pipeline_name, count(DISTINCT run_id) AS runs,
               count(*) FILTER (WHERE final_status = 'success') AS succeeded,
               count(*) FILTER (WHERE final_status = 'fail') AS failed,
               count(*) FILTER (WHERE final_status = 'running') AS open,
               CASE WHEN count(*) FILTER (WHERE final_status IN ('success', 'fail')) > 0
                    THEN (count(*) FILTER (WHERE final_status = 'fail'))::DOUBLE
                         / count(*) FILTER (WHERE final_status IN ('success', 'fail')) END
                 AS failure_rate,
               max(ended_at) FILTER (WHERE final_status = 'success') AS last_success_at,
               avg(epoch(ended_at) - epoch(started_at))
                 FILTER (WHERE final_status = 'success') AS mean_success_seconds
        FROM h GROUP BY 1""",
    "fetch_completeness": """
        WITH p AS (
          SELECT fetch_id, search_query, location_param, page,
                 bool_or(status_code = 200) AS ok,
                 bool_or(status_code = 200 AND next IS NULL) AS ends,
                 count(*) FILTER (WHERE status_code <> 200) AS failed,
                 max(CASE WHEN status_code = 200 THEN coalesce(len(results), 0) END) AS results
          FROM feed_pages GROUP BY 1, 2, 3, 4),
        f AS (
          SELECT fetch_id, search_query, location_param,
                 count(*) FILTER (WHERE ok) AS pages_ok,
                 max(page) FILTER (WHERE ok) AS max_page,
                 min(page) FILTER (WHERE ends) AS end_page,
                 sum(failed) AS failed, coalesce(sum(results), 0) AS results
          FROM p GROUP BY 1, 2, 3),
        upto AS (
          SELECT f.fetch_id, f.search_query, f.location_param, count(*) AS n
          FROM f JOIN p ON p.fetch_id = f.fetch_id AND p.search_query = f.search_query
            AND p.location_param IS NOT DISTINCT FROM f.location_param
          WHERE p.ok AND p.page BETWEEN 1 AND f.end_page
          GROUP BY 1, 2, 3)
        SELECT f.fetch_id, f.search_query, f.location_param, f.pages_ok, f.max_page,
               coalesce(f.end_page IS NOT NULL AND upto.n = f.end_page, false) AS reached_end,
               f.failed, f.results
        FROM f LEFT JOIN upto ON upto.fetch_id = f.fetch_id
          AND upto.search_query = f.search_query
          AND upto.location_param IS NOT DISTINCT FROM f.location_param""",
    "validate_feed_pages": """
        SELECT page_id, fetch_id, page, status_code, reason FROM (
          SELECT page_id, fetch_id, page, status_code, CASE
              WHEN status_code <> 200 THEN 'status'
              WHEN results IS NULL THEN 'no_results'
              WHEN list_bool_or(list_transform(results, lambda r: r.id IS NULL OR r.id = ''))
                THEN 'no_id'
              WHEN page_id > min(page_id) OVER (PARTITION BY fetch_id, search_query, page,
                                                fetched_at) THEN 'duplicate_landing'
              WHEN next IS NULL AND max(page) OVER (PARTITION BY fetch_id, search_query) > page
                THEN 'bad_next' END AS reason
          FROM feed_pages)
        WHERE reason IS NOT NULL""",
    "bootstrap_or_refresh": """
        WITH ok AS (
          SELECT * FROM feed_pages WHERE status_code = 200
          QUALIFY row_number() OVER (PARTITION BY fetch_id, search_query, page
                                     ORDER BY page_id) = 1),
        ends AS (
          SELECT *, min(CASE WHEN next IS NULL THEN page END)
                      OVER (PARTITION BY fetch_id, search_query) AS last_page
          FROM ok),
        kept AS (SELECT * FROM ends WHERE last_page IS NULL OR page <= last_page)
        SELECT fetch_id, page, CAST(u.pos AS INTEGER) AS position, u.r.id AS id
        FROM kept, LATERAL (SELECT unnest(results) AS r,
                                   generate_subscripts(results, 1) AS pos) u
        WHERE results IS NOT NULL""",
    "keyword_demand": """
        WITH kw AS (
          SELECT DISTINCT job_id, job_title, year(date_posted) AS year, k AS keyword
          FROM clean_jobs, LATERAL (SELECT unnest(keywords) AS k)
          WHERE k IS NOT NULL),
        yt AS (SELECT year(date_posted) AS year, count(*) AS year_postings
               FROM clean_jobs GROUP BY 1)
        SELECT kw.year, kw.keyword, count(*) AS num_postings, yt.year_postings,
               count(*) / yt.year_postings AS share
        FROM kw JOIN yt ON kw.year IS NOT DISTINCT FROM yt.year
        GROUP BY kw.year, kw.keyword, yt.year_postings""",
    "company_share": """
        SELECT company_name, count(*) AS num_postings,
               count(*) / (SELECT count(*) FROM clean_jobs) AS share
        FROM clean_jobs GROUP BY company_name""",
    "jobs_as_of_run": """
        WITH run AS (SELECT pipeline_name, run_id, min(timestamp) AS started_at FROM run_log
                     WHERE status = 'start' GROUP BY 1, 2),
        state AS (
          SELECT pipeline_name, run_id, id, max(fetched_at) AS latest,
                 arg_max(coalesce(CAST(remote AS VARCHAR), '-'), (fetched_at, fetch_id, page)) AS remote
          FROM run JOIN postings ON fetched_at < started_at GROUP BY 1, 2, 3)
        SELECT pipeline_name, run_id, started_at, count(id) AS num_jobs,
               count(*) FILTER (WHERE remote = 'true') AS num_remote,
               count(*) FILTER (WHERE remote = 'false') AS num_office, max(latest) AS latest_delivery
        FROM run LEFT JOIN state USING (pipeline_name, run_id) GROUP BY 1, 2, 3""",
    "open_roles_by_day": _OPENINGS + """
        SELECT day, count(*) FILTER (WHERE CAST(first_seen AS DATE) = day) AS newly_seen,
               count(*) FILTER (WHERE CAST(ended_at AS DATE) = day) AS ended,
               count(*) FILTER (WHERE day BETWEEN CAST(first_seen AS DATE) AND CAST(last_seen AS DATE))
                 AS surely_open,
               count(*) FILTER (WHERE day BETWEEN CAST(first_seen AS DATE)
                                AND coalesce(CAST(ended_at AS DATE), DATE '9999-01-01')) AS possibly_open
        FROM opening, (SELECT CAST(unnest(generate_series(
               CAST(min(first_seen) AS DATE), CAST(greatest(max(last_seen), max(ended_at)) AS DATE),
               INTERVAL 1 DAY)) AS DATE) AS day FROM opening) GROUP BY day""",
    "close_ended_jobs": _OPENINGS + "SELECT * FROM opening",
    "demand_totals": f"""
        SELECT CASE GROUPING_ID(resolved_country, resolved_city, employment_type)
                 WHEN 0 THEN 'country,city,employment_type' WHEN 1 THEN 'country,city'
                 WHEN 2 THEN 'country,employment_type' WHEN 3 THEN 'country'
                 WHEN 6 THEN 'employment_type' ELSE 'total' END AS level,
               resolved_country, resolved_city, employment_type, count(*) AS num_jobs,
               count(DISTINCT {_LK.format(x='company_name')}) AS num_companies
        FROM clean_jobs GROUP BY GROUPING SETS (
          (resolved_country, resolved_city, employment_type), (resolved_country, resolved_city),
          (resolved_country, employment_type), (resolved_country), (employment_type), ())""",
    "ranked_job_search": f"""
        WITH job AS (
          SELECT id, {_WORDS.format(x="concat_ws(' ', role, text)")} AS words FROM postings
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, page DESC) = 1),
        asked AS (SELECT DISTINCT search_query, unnest({_WORDS.format(x='search_query')}) AS w
                  FROM feed_pages),
        hit AS (SELECT id, w, len(words) AS l, len(list_filter(words, lambda x: x = w)) AS f
                FROM job, (SELECT DISTINCT w FROM asked) WHERE list_contains(words, w)),
        held AS (SELECT w, count(*) AS d FROM hit GROUP BY w),
        scored AS (
          SELECT search_query, id, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f
                   / (f + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
          FROM asked JOIN hit USING (w) JOIN held USING (w),
               (SELECT count(*) AS n, avg(len(words)) AS a FROM job) GROUP BY ALL)
        SELECT search_query, row_number() OVER (PARTITION BY search_query ORDER BY score DESC, id) AS rank,
               id, score FROM scored QUALIFY rank <= 10""",
    "company_aliases": f"""
        WITH name AS (SELECT DISTINCT company_name AS n, list_distinct({_WORDS.format(x='company_name')}) AS ws
                      FROM postings WHERE company_name IS NOT NULL),
        worded AS (SELECT * FROM name WHERE len(ws) > 0),
        word AS (SELECT n, unnest(ws) AS w FROM worded),
        heavy AS (SELECT w, ln(1 + (SELECT count(*) FROM worded) / count(*)) AS g FROM word GROUP BY w),
        whole AS (SELECT n, sum(g) AS g FROM word JOIN heavy USING (w) GROUP BY n),
        both_ AS (SELECT x.n AS a, y.n AS b, sum(g) AS g
                  FROM word x JOIN word y ON x.w = y.w AND x.n < y.n JOIN heavy ON heavy.w = x.w GROUP BY ALL)
        SELECT a, b, round(both_.g / (x.g + y.g - both_.g), 6) AS similarity
        FROM both_ JOIN whole x ON x.n = a JOIN whole y ON y.n = b WHERE similarity > 0.5""",
    "skill_pairs": """
        WITH skill AS (
          SELECT DISTINCT job_id, job_title, k
          FROM clean_jobs, LATERAL (SELECT unnest(keywords) AS k) WHERE k IS NOT NULL),
        per_skill AS (SELECT k, count(*) AS n FROM skill GROUP BY k),
        pair AS (
          SELECT x.k AS skill_a, y.k AS skill_b, count(*) AS num_jobs
          FROM skill x JOIN skill y USING (job_id, job_title) WHERE x.k < y.k GROUP BY ALL)
        SELECT skill_a, skill_b, num_jobs,
               num_jobs * (SELECT count(DISTINCT (job_id, job_title)) FROM skill) / (a.n * b.n)
                 AS lift
        FROM pair JOIN per_skill a ON a.k = skill_a JOIN per_skill b ON b.k = skill_b""",
    "report_coverage": """
        WITH judged AS (
          SELECT source, CASE WHEN location_status <> 'resolved' THEN location_status
              WHEN EXISTS (SELECT 1 FROM serving_population p
                           WHERE p.city = resolved_city AND p.country = resolved_country)
                THEN 'counted' ELSE 'not_listed' END AS outcome
          FROM clean_jobs)
        SELECT source, outcome, count(*) AS num_jobs,
               count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
        FROM judged GROUP BY source, outcome""",
}


def _with_base(body: str) -> str:
    """Prefix the shared definitions; a body's own WITH list continues them."""
    text = body.strip()
    if text.upper().startswith("WITH "):
        return BASE + ", " + text[5:]
    return BASE + text


REFERENCE_SQL: dict[str, str] = {name: _with_base(body) for name, body in _QUERIES.items()}
