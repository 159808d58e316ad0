"""Reference SQL (DuckDB dialect) stating what the warehouse jobs and reports
return, computed straight from the five raw tables registered as views
under their own names.

This is an independent second implementation used to test the Spark jobs:
the cleaning, validation and keep-first rules are restated in SQL (file
order comes from ``row_number() OVER ()`` on each raw view), then every
report is a plain query over the rebuilt tables. Constants below are
composed once at import from small expression templates.
"""

from __future__ import annotations

from caregrid.functions.cleaning import MISSING_TOKENS
from caregrid.plans.schema import (
    CATEGORIES,
    FACT_REJECT_REASON,
    FOREIGN_KEYS,
    HOSPITAL_REJECT_REASON,
    HOSPITAL_SOURCE,
    HOSPITAL_TARGETS,
    MEASURE_SOURCES,
    MEASURE_TARGETS,
    REGION_STATES,
    REGIONS,
    STATE_CODES,
    WAREHOUSE_TABLES,
)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_q(t) for t in MISSING_TOKENS)
_STATES = ", ".join(_q(s) for s in STATE_CODES)
_GEO = ", ".join(f"({_q(s)}, {_q(r)})" for r, ss in REGION_STATES.items() for s in ss)


def _nul(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _score(x: str) -> str:
    return rf"TRY_CAST(NULLIF(regexp_extract(replace({x}, '%', ''), '[-+]?\d*\.?\d+'), '') AS DECIMAL(12,4))"


def _whole(x: str) -> str:
    t = _trim(x)
    d = rf"(CASE WHEN regexp_full_match({t}, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?') THEN TRY_CAST({t} AS DOUBLE) END)"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) END)"


def _flag(x: str) -> str:
    t = f"lower({_trim(x)})"
    return f"(CASE WHEN {t} IN ('yes', 'true') THEN true WHEN {t} IN ('no', 'false') THEN false END)"


def _date(x: str) -> str:
    return (f"CAST(COALESCE(TRY_STRPTIME({x}, '%m/%d/%Y'), TRY_STRPTIME({x}, '%Y-%m-%d')) AS DATE)")


def _r2(x: str) -> str:
    return f"CAST(ROUND(CAST({x} AS DECIMAL(28,10)), 2) AS DOUBLE)"


def _flag_sign(x: str) -> str:
    r = _r2(x)
    return f"(CASE WHEN {r} > 0 THEN 'Above' WHEN {r} < 0 THEN 'Below' WHEN {r} = 0 THEN 'At' END)"


def _stage(table: str, src: int, source_file: str, category: str, cols: dict[str, str | None]) -> str:
    def c(name: str) -> str:
        raw = cols.get(name)
        return "CAST(NULL AS VARCHAR)" if raw is None else _nul(raw)
    start = _date(c("start_date"))
    return f"""
  SELECT {_q(source_file)} AS source_file, {_q(category)} AS category,
         {_trim(c('facility_id'))} AS facility_id, {_trim(c('measure_id'))} AS measure_id,
         {_trim(c('measure_name'))} AS measure_name, {_score(c('score'))} AS score,
         {_whole(c('sample_size'))} AS sample_size, {_whole(c('denominator'))} AS denominator,
         {start} AS start_date, {_date(c('end_date'))} AS end_date,
         CAST(strftime({start}, '%Y%m%d') AS INTEGER) AS date_key,
         {c('compared_to_national')} AS compared_to_national, {src} AS src, rn
  FROM (SELECT *, row_number() OVER () AS rn FROM {table})"""


_COMMON = dict(facility_id="facility_id", measure_id="measure_id", measure_name="measure_name",
               score="score", start_date="start_date", end_date="end_date")

# The whole warehouse build as CTEs: dim_geography, dim_hospital,
# rejected_hospitals, staged, dim_measure, dim_time, checked,
# fact_hospital_measures, rejected_facts.
WAREHOUSE_CTES = f"""
WITH
dim_geography AS (SELECT * FROM (VALUES {_GEO}) AS g(state, region)),
h_clean AS (
  SELECT {_trim(_nul('facility_id'))} AS facility_id, {_trim(_nul('facility_name'))} AS name,
         {_nul('address')} AS address, {_nul('city_town')} AS city,
         upper({_trim(_nul('state'))}) AS state, {_nul('zip_code')} AS zip,
         {_nul('county_parish')} AS county, {_nul('telephone_number')} AS phone,
         {_nul('hospital_type')} AS type, {_nul('hospital_ownership')} AS ownership,
         {_flag(_nul('emergency_services'))} AS emergency_services,
         {_whole(_nul('hospital_overall_rating'))} AS overall_rating, rn
  FROM (SELECT *, row_number() OVER () AS rn FROM hospital_info)),
h_checked AS (
  SELECT *, COALESCE(facility_id IS NULL OR name IS NULL OR state IS NULL
                     OR state NOT IN ({_STATES}), true) AS bad
  FROM h_clean),
dim_hospital AS (
  SELECT facility_id, name, address, city, state, zip, county, phone, type, ownership,
         emergency_services, overall_rating
  FROM h_checked WHERE NOT bad
  QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY rn) = 1),
rejected_hospitals AS (
  SELECT facility_id, name, address, city, state, zip, county, phone, type, ownership,
         emergency_services, overall_rating, {_q(HOSPITAL_REJECT_REASON)} AS rejection_reason
  FROM h_checked WHERE bad),
staged AS (
{_stage('timely_effective_care', 0, 'timely_care', 'Timely Care',
        dict(_COMMON, sample_size='footnote'))}
  UNION ALL
{_stage('complications_deaths', 1, 'complications', 'Complications and Deaths',
        dict(_COMMON, sample_size='footnote', denominator='denominator',
             compared_to_national='compared_to_national'))}
  UNION ALL
{_stage('patient_survey', 2, 'patient_experience', 'Patient Experience',
        dict(_COMMON, measure_id='hcahps_measure_id', measure_name='hcahps_question',
             score='hcahps_answer_percent', sample_size='number_of_completed_surveys'))}
  UNION ALL
{_stage('unplanned_visits', 3, 'readmissions', 'Readmissions and Deaths',
        dict(_COMMON, sample_size='number_of_patients', denominator='denominator',
             compared_to_national='compared_to_national'))}
),
dim_measure AS (
  SELECT measure_id, measure_name, measure_name AS measure_description, category
  FROM staged WHERE measure_id IS NOT NULL AND measure_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY measure_id ORDER BY src, rn) = 1),
dim_time AS (
  SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
         CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
         CAST(month(full_date) AS INTEGER) AS month, strftime(full_date, '%B') AS month_name
  FROM (SELECT DISTINCT start_date AS full_date FROM staged WHERE start_date IS NOT NULL)),
checked AS (
  SELECT s.*,
         s.facility_id IS NULL AS missing_facility_id,
         s.measure_id IS NULL AS missing_measure_id,
         s.date_key IS NULL AS missing_date_key,
         s.score IS NULL AS missing_score,
         s.facility_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM dim_hospital h WHERE h.facility_id = s.facility_id) AS unknown_facility,
         s.measure_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM dim_measure m WHERE m.measure_id = s.measure_id) AS unknown_measure
  FROM staged s),
checked_flag AS (
  SELECT *, (missing_facility_id OR missing_measure_id OR missing_date_key OR missing_score
             OR unknown_facility OR unknown_measure) AS bad
  FROM checked),
fact_hospital_measures AS (
  SELECT row_number() OVER () AS fact_id, facility_id, measure_id, date_key, score, sample_size,
         denominator, start_date, end_date, compared_to_national
  FROM checked_flag WHERE NOT bad
  QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id, start_date, end_date
                             ORDER BY src, rn) = 1),
rejected_facts AS (
  SELECT facility_id, measure_id, score, sample_size, denominator, start_date, end_date,
         compared_to_national, source_file, date_key, {_q(FACT_REJECT_REASON)} AS rejection_reason
  FROM checked_flag WHERE bad),
fact_m AS (
  SELECT f.*, m.category, m.measure_name FROM fact_hospital_measures f
  JOIN dim_measure m USING (measure_id)),
er_facts AS (
  SELECT f.*, h.state, g.region FROM fact_hospital_measures f
  JOIN dim_measure m USING (measure_id)
  JOIN dim_hospital h USING (facility_id)
  JOIN dim_geography g ON g.state = h.state
  WHERE m.category = 'Timely Care'
    AND (lower(m.measure_name) LIKE '%emergency%' OR lower(m.measure_name) LIKE '%ed%'
         OR lower(m.measure_name) LIKE '%wait%')),
composites AS (
  SELECT facility_id, count(*) AS n, avg(score) AS composite
  FROM fact_hospital_measures GROUP BY facility_id)
"""

_HOSP_COLS = ("facility_id, name, address, city, state, zip, county, phone, type, ownership, "
              "emergency_services, overall_rating")

_BODIES: dict[str, str] = {
    "dim_hospital": f"SELECT {_HOSP_COLS} FROM dim_hospital",
    "rejected_hospitals": "SELECT * FROM rejected_hospitals",
    "staged_measures": """SELECT source_file, category, facility_id, measure_id, measure_name, score,
        sample_size, denominator, start_date, end_date, date_key, compared_to_national FROM staged""",
    "dim_measure": "SELECT * FROM dim_measure",
    "dim_time": "SELECT * FROM dim_time",
    "fact_hospital_measures": "SELECT * FROM fact_hospital_measures",
    "rejected_facts": "SELECT * FROM rejected_facts",
    "load_report": """
SELECT 'dim_geography' AS table_name, 51::BIGINT AS rows_read, 0::BIGINT AS rows_rejected,
       0::BIGINT AS rows_duplicate, (SELECT count(*) FROM dim_geography)::BIGINT AS rows_loaded
UNION ALL
SELECT 'dim_hospital', (SELECT count(*) FROM hospital_info), (SELECT count(*) FROM rejected_hospitals),
       (SELECT count(*) FROM hospital_info) - (SELECT count(*) FROM rejected_hospitals)
         - (SELECT count(*) FROM dim_hospital), (SELECT count(*) FROM dim_hospital)
UNION ALL
SELECT 'dim_measure', (SELECT count(*) FROM staged),
       (SELECT count(*) FROM staged WHERE measure_id IS NULL OR measure_name IS NULL),
       (SELECT count(*) FROM staged WHERE measure_id IS NOT NULL AND measure_name IS NOT NULL)
         - (SELECT count(*) FROM dim_measure), (SELECT count(*) FROM dim_measure)
UNION ALL
SELECT 'dim_time', (SELECT count(*) FROM staged), (SELECT count(*) FROM staged WHERE start_date IS NULL),
       (SELECT count(*) FROM staged WHERE start_date IS NOT NULL) - (SELECT count(*) FROM dim_time),
       (SELECT count(*) FROM dim_time)
UNION ALL
SELECT 'fact_hospital_measures', (SELECT count(*) FROM staged), (SELECT count(*) FROM rejected_facts),
       (SELECT count(*) FROM staged) - (SELECT count(*) FROM rejected_facts)
         - (SELECT count(*) FROM fact_hospital_measures), (SELECT count(*) FROM fact_hospital_measures)""",
    "reject_breakdown": """
SELECT source_file, test, CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_rows
FROM (UNPIVOT (SELECT source_file, missing_facility_id, missing_measure_id, missing_date_key,
                      missing_score, unknown_facility, unknown_measure FROM checked)
      ON missing_facility_id, missing_measure_id, missing_date_key, missing_score,
         unknown_facility, unknown_measure INTO NAME test VALUE failed)
GROUP BY source_file, test""",
    "top_bottom_hospitals_by_state": """
SELECT state, name AS hospital_name, city, type AS hospital_type, ownership, overall_rating,
       CASE WHEN top_rank <= 5 THEN 'Top 5' ELSE 'Bottom 5' END AS ranking_group
FROM (SELECT *,
        row_number() OVER (PARTITION BY state ORDER BY overall_rating DESC, name, facility_id) AS top_rank,
        row_number() OVER (PARTITION BY state ORDER BY overall_rating ASC, name, facility_id) AS bottom_rank
      FROM dim_hospital WHERE overall_rating IS NOT NULL)
WHERE top_rank <= 5 OR bottom_rank <= 5""",
    "er_wait_by_region": f"""
SELECT region, CAST(count(DISTINCT facility_id) AS BIGINT) AS hospital_count,
       CAST(count(*) AS BIGINT) AS measure_record_count,
       {_r2('avg(score)')} AS avg_er_wait_score,
       {_r2('(SELECT avg(score) FROM er_facts)')} AS national_avg_er_wait_score,
       {_r2('avg(score) - (SELECT avg(score) FROM er_facts)')} AS difference_from_national
FROM er_facts GROUP BY region""",
    "er_wait_by_state": f"""
SELECT state, any_value(region) AS region, CAST(count(DISTINCT facility_id) AS BIGINT) AS hospital_count,
       CAST(count(*) AS BIGINT) AS measure_record_count,
       {_r2('avg(score)')} AS avg_er_wait_score,
       {_r2('(SELECT avg(score) FROM er_facts)')} AS national_avg_er_wait_score,
       {_r2('avg(score) - (SELECT avg(score) FROM er_facts)')} AS difference_from_national
FROM er_facts GROUP BY state""",
    "readmission_vs_experience": f"""
, r AS (SELECT facility_id, avg(score) AS r FROM fact_m WHERE category = 'Readmissions and Deaths' GROUP BY facility_id),
e AS (SELECT facility_id, avg(score) AS e FROM fact_m WHERE category = 'Patient Experience' GROUP BY facility_id),
b AS (SELECT (SELECT avg(r) FROM r) AS nr, (SELECT avg(e) FROM e) AS ne)
SELECT h.facility_id, h.name AS hospital_name, h.city, h.state,
       {_r2('r.r')} AS avg_readmission_score, {_r2('e.e')} AS avg_patient_experience_score,
       {_r2('b.nr')} AS national_avg_readmission, {_r2('b.ne')} AS national_avg_patient_experience
FROM r JOIN e USING (facility_id) CROSS JOIN b JOIN dim_hospital h USING (facility_id)
WHERE r.r > b.nr AND e.e < b.ne
ORDER BY r.r DESC, e.e ASC, h.facility_id LIMIT 100""",
    "yoy_score_change_by_state": f"""
, y AS (SELECT h.state, CAST(year(f.start_date) AS INTEGER) AS year, count(*) AS n, avg(f.score) AS m
        FROM fact_hospital_measures f JOIN dim_hospital h USING (facility_id) GROUP BY 1, 2)
SELECT state, year, CAST(n AS BIGINT) AS measure_record_count, {_r2('m')} AS avg_quality_score,
       {_r2('lag(m) OVER (PARTITION BY state ORDER BY year)')} AS prior_year_avg_quality_score,
       {_r2('m - lag(m) OVER (PARTITION BY state ORDER BY year)')} AS yoy_change
FROM y""",
    "yoy_score_change_by_measure": f"""
, y AS (SELECT measure_id, CAST(year(start_date) AS INTEGER) AS year, count(*) AS n,
               count(DISTINCT facility_id) AS h, avg(score) AS m
        FROM fact_hospital_measures GROUP BY 1, 2)
SELECT y.measure_id, year, d.measure_name, d.category, CAST(n AS BIGINT) AS measure_record_count,
       CAST(h AS BIGINT) AS hospital_count, {_r2('m')} AS avg_score,
       {_r2('lag(m) OVER (PARTITION BY y.measure_id ORDER BY year)')} AS prior_year_avg_score,
       {_r2('m - lag(m) OVER (PARTITION BY y.measure_id ORDER BY year)')} AS yoy_change
FROM y JOIN dim_measure d USING (measure_id)""",
    "hospital_yoy_composite": f"""
, y AS (SELECT facility_id, CAST(year(start_date) AS INTEGER) AS year, count(*) AS n, avg(score) AS m
        FROM fact_hospital_measures GROUP BY 1, 2)
SELECT facility_id, year, CAST(n AS BIGINT) AS measure_record_count, {_r2('m')} AS composite_score,
       {_r2('lag(m) OVER (PARTITION BY facility_id ORDER BY year)')} AS prior_composite_score,
       {_r2('m - lag(m) OVER (PARTITION BY facility_id ORDER BY year)')} AS composite_change
FROM y""",
    "ownership_composite_rank": f"""
, c AS (SELECT h.ownership, c.facility_id, h.name AS hospital_name, h.state,
               {_r2('c.composite')} AS composite_score
        FROM composites c JOIN dim_hospital h USING (facility_id))
SELECT ownership, facility_id, hospital_name, state, composite_score,
       CAST(rank() OVER (PARTITION BY ownership ORDER BY composite_score DESC) AS INTEGER) AS ownership_rank
FROM c""",
    "state_quality_summary": f"""
SELECT h.state, any_value(g.region) AS region, CAST(count(DISTINCT h.facility_id) AS BIGINT) AS hospital_count,
       {_r2('avg(h.overall_rating)')} AS avg_overall_rating,
       CAST(count(f.fact_id) AS BIGINT) AS measure_record_count,
       {_r2('avg(f.score)')} AS avg_measure_score,
       min(f.score) AS min_measure_score, max(f.score) AS max_measure_score
FROM dim_hospital h LEFT JOIN fact_hospital_measures f USING (facility_id)
LEFT JOIN dim_geography g ON g.state = h.state
GROUP BY h.state""",
    "state_category_rank": f"""
, s AS (SELECT category, h.state, count(DISTINCT facility_id) AS hc, count(*) AS n,
               {_r2('avg(score)')} AS avg_score
        FROM fact_m JOIN dim_hospital h USING (facility_id) GROUP BY 1, 2)
SELECT category, state, CAST(hc AS BIGINT) AS hospital_count, CAST(n AS BIGINT) AS measure_record_count,
       avg_score, CAST(rank() OVER (PARTITION BY category ORDER BY avg_score DESC) AS INTEGER) AS state_rank
FROM s""",
    "conflicting_measure_reports": """
, v AS (SELECT *, first(score) OVER (PARTITION BY facility_id, measure_id, start_date, end_date ORDER BY src, rn) AS loaded
        FROM checked_flag WHERE NOT bad)
SELECT facility_id, measure_id, start_date, end_date, count(*) AS report_count,
       CAST(count(DISTINCT source_file) AS INTEGER) AS source_count, count(DISTINCT score) AS score_count,
       any_value(loaded) AS loaded_score, min(score) AS min_score, max(score) AS max_score
FROM v GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT score) > 1""",
    # Every covered day is listed; a gap lies between two that do not follow each other.
    "reporting_gaps": """
, days AS (SELECT DISTINCT facility_id, measure_id,
                  unnest(generate_series(start_date, greatest(start_date, COALESCE(end_date, start_date)), INTERVAL 1 DAY))::DATE AS d
           FROM fact_hospital_measures),
n AS (SELECT *, lead(d) OVER (PARTITION BY facility_id, measure_id ORDER BY d) AS next FROM days)
SELECT facility_id, measure_id, d + 1 AS gap_start, next - 1 AS gap_end, CAST(next - d - 1 AS INTEGER) AS gap_days
FROM n WHERE next - d > 1""",
    "hospital_quality_index": """
, x AS (SELECT f.measure_id, f.facility_id, f.category, f.measure_name, h.overall_rating AS r, avg(f.score) AS x
        FROM fact_m f JOIN dim_hospital h USING (facility_id) GROUP BY 1, 2, 3, 4, 5),
st AS (SELECT measure_id, avg(x) AS m, stddev_pop(x) AS s,
              CASE WHEN any_value(category) = 'Patient Experience' THEN 1
                   WHEN any_value(category) <> 'Timely Care' OR lower(any_value(measure_name)) LIKE '%wait%' THEN -1
                   ELSE sign(covar_pop(x, r)) END AS d
       FROM x GROUP BY 1 HAVING min(x) < max(x)),
i AS (SELECT facility_id, CAST(count(*) AS INTEGER) AS n, CAST(round(CAST(avg(d * (x - m) / s) AS DECIMAL(28, 12)), 4) AS DOUBLE) AS q
      FROM x JOIN st USING (measure_id) WHERE d <> 0 GROUP BY 1)
SELECT facility_id, h.name AS hospital_name, h.state, n AS measure_count, q AS quality_index,
       CAST(rank() OVER (ORDER BY q DESC) AS INTEGER) AS quality_rank
FROM i JOIN dim_hospital h USING (facility_id)""",
    "measure_outlier_hospitals": """
, hm AS (SELECT measure_id, facility_id, avg(score) AS hospital_mean
         FROM fact_hospital_measures GROUP BY 1, 2),
st AS (SELECT measure_id, avg(hospital_mean) AS measure_mean, stddev_pop(hospital_mean) AS measure_sd
       FROM hm GROUP BY 1)
SELECT measure_id, facility_id, hospital_mean, measure_mean, measure_sd,
       (hospital_mean - measure_mean) / measure_sd AS z_score
FROM hm JOIN st USING (measure_id)
WHERE measure_sd > 0 AND abs((hospital_mean - measure_mean) / measure_sd) > 3""",
    "national_overview": """
SELECT (SELECT count(*) FROM dim_hospital)::BIGINT AS total_hospitals,
       (SELECT avg(overall_rating) FROM dim_hospital)::DOUBLE AS avg_overall_rating,
       (SELECT avg(score) FROM er_facts)::DOUBLE AS avg_er_wait_score,
       (SELECT count(*) FROM fact_hospital_measures)::BIGINT AS total_measure_records""",
    "rating_by_state": """
SELECT h.state, any_value(g.region) AS region, CAST(count(*) AS BIGINT) AS hospital_count,
       CAST(count(h.overall_rating) AS BIGINT) AS rated_hospital_count,
       avg(h.overall_rating)::DOUBLE AS avg_overall_rating
FROM dim_hospital h LEFT JOIN dim_geography g ON g.state = h.state GROUP BY h.state""",
    "rating_by_region": """
SELECT g.region, CAST(count(*) AS BIGINT) AS hospital_count,
       CAST(count(h.overall_rating) AS BIGINT) AS rated_hospital_count,
       avg(h.overall_rating)::DOUBLE AS avg_overall_rating
FROM dim_hospital h JOIN dim_geography g ON g.state = h.state GROUP BY g.region""",
    "rating_distribution": """
SELECT overall_rating, CAST(count(*) AS BIGINT) AS hospital_count,
       count(*) / (SELECT count(*) FROM dim_hospital)::DOUBLE AS share
FROM dim_hospital GROUP BY overall_rating""",
    "comparison_matrix": f"""
, nat AS (SELECT category, avg(score) AS national_avg_score FROM fact_m GROUP BY category),
c AS (SELECT facility_id, category, avg(score) AS avg_score FROM fact_m GROUP BY 1, 2)
SELECT c.facility_id, c.category, h.name AS hospital_name, c.avg_score, nat.national_avg_score,
       c.avg_score - nat.national_avg_score AS difference,
       {_flag_sign('c.avg_score - nat.national_avg_score')} AS benchmark_flag
FROM c JOIN nat USING (category) LEFT JOIN dim_hospital h USING (facility_id)""",
    "hospital_ranking": f"""
, c AS (SELECT facility_id, {_r2('composite')} AS composite_score FROM composites)
SELECT c.facility_id, h.name AS hospital_name, h.state, h.ownership, composite_score,
       CAST(rank() OVER (ORDER BY composite_score DESC) AS INTEGER) AS composite_rank,
       CASE WHEN count(*) OVER () > 1
            THEN (rank() OVER (ORDER BY composite_score ASC) - 1) / (count(*) OVER () - 1)::DOUBLE
            ELSE 0.0 END AS percentile_rank
FROM c LEFT JOIN dim_hospital h USING (facility_id)""",
    "experience_vs_readmission": """
SELECT facility_id, any_value(h.name) AS hospital_name, any_value(h.state) AS state,
       avg(score) FILTER (WHERE category = 'Patient Experience') AS avg_patient_experience_score,
       avg(score) FILTER (WHERE category = 'Readmissions and Deaths') AS avg_readmission_score
FROM fact_m JOIN dim_hospital h USING (facility_id)
WHERE category IN ('Patient Experience', 'Readmissions and Deaths')
GROUP BY facility_id""",
    "score_trend_yearly": """
SELECT t.year, CAST(count(*) AS BIGINT) AS measure_record_count,
       CAST(count(DISTINCT f.facility_id) AS BIGINT) AS hospital_count, avg(f.score) AS avg_measure_score
FROM fact_hospital_measures f JOIN dim_time t USING (date_key) GROUP BY t.year""",
    "score_trend_quarterly": """
SELECT t.year, t.quarter, CAST(count(*) AS BIGINT) AS measure_record_count,
       CAST(count(DISTINCT f.facility_id) AS BIGINT) AS hospital_count, avg(f.score) AS avg_measure_score
FROM fact_hospital_measures f JOIN dim_time t USING (date_key) GROUP BY t.year, t.quarter""",
    "score_trend_monthly": """
SELECT t.year, t.month, any_value(t.month_name) AS month_name, CAST(count(*) AS BIGINT) AS measure_record_count,
       CAST(count(DISTINCT f.facility_id) AS BIGINT) AS hospital_count, avg(f.score) AS avg_measure_score
FROM fact_hospital_measures f JOIN dim_time t USING (date_key) GROUP BY t.year, t.month""",
    "composite_by_ownership": """
SELECT h.ownership, CAST(count(*) AS BIGINT) AS hospital_count, avg(c.composite) AS avg_composite_score
FROM composites c JOIN dim_hospital h USING (facility_id) GROUP BY h.ownership""",
    "hospital_summary": """
, p AS (SELECT facility_id, count(*) AS n, avg(score) AS m, count(DISTINCT category) AS c
        FROM fact_m GROUP BY facility_id)
SELECT h.facility_id, h.name, h.city, h.state, g.region, h.type, h.ownership, h.emergency_services,
       h.overall_rating, CAST(COALESCE(p.n, 0) AS BIGINT) AS measure_record_count,
       p.m AS avg_measure_score, CAST(COALESCE(p.c, 0) AS INTEGER) AS categories_reported
FROM dim_hospital h LEFT JOIN p USING (facility_id) LEFT JOIN dim_geography g ON g.state = h.state""",
    "hospital_measure_benchmark": f"""
, nat AS (SELECT measure_id, year(start_date) AS y, avg(score) AS national_avg_score
          FROM fact_hospital_measures GROUP BY 1, 2)
SELECT f.facility_id, f.measure_id, f.start_date, f.end_date, f.measure_name, f.category, f.score,
       nat.national_avg_score, CAST(f.score AS DOUBLE) - nat.national_avg_score AS difference,
       {_flag_sign('CAST(f.score AS DOUBLE) - nat.national_avg_score')} AS benchmark_flag
FROM fact_m f JOIN nat ON nat.measure_id = f.measure_id AND nat.y = year(f.start_date)""",
    "sliced_overview": f"""
, sh AS (SELECT h.* FROM dim_hospital h JOIN dim_geography g ON g.state = h.state
         WHERE g.region = 'South' AND h.type = 'Acute Care Hospitals'),
mf AS (SELECT * FROM fact_m WHERE category = 'Timely Care'),
s AS (SELECT count(*) AS n, avg(score) AS m FROM mf WHERE facility_id IN (SELECT facility_id FROM sh)),
nat AS (SELECT avg(score) AS m FROM mf)
SELECT (SELECT count(*) FROM sh)::BIGINT AS total_hospitals,
       (SELECT avg(overall_rating) FROM sh)::DOUBLE AS avg_overall_rating,
       s.n::BIGINT AS total_measure_records, s.m AS avg_measure_score, nat.m AS national_avg_measure_score,
       s.m - nat.m AS difference, {_flag_sign('s.m - nat.m')} AS benchmark_flag
FROM s, nat""",
    "state_benchmark_flags": f"""
, nat AS (SELECT category, avg(score) AS national_avg_score FROM fact_m GROUP BY category),
s AS (SELECT h.state, f.category, count(*) AS n, avg(f.score) AS avg_score
      FROM fact_m f JOIN dim_hospital h USING (facility_id) GROUP BY 1, 2)
SELECT s.state, s.category, CAST(s.n AS BIGINT) AS measure_record_count, s.avg_score, nat.national_avg_score,
       s.avg_score - nat.national_avg_score AS difference,
       {_flag_sign('s.avg_score - nat.national_avg_score')} AS benchmark_flag
FROM s JOIN nat USING (category)""",
    "measure_coverage": """
, p AS (SELECT measure_id, count(DISTINCT facility_id) AS h, count(*) AS n, avg(score) AS m,
               min(score) AS lo, max(score) AS hi FROM fact_hospital_measures GROUP BY measure_id)
SELECT d.measure_id, d.measure_name, d.category, CAST(COALESCE(p.h, 0) AS BIGINT) AS hospital_count,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS measure_record_count, p.m AS avg_score,
       p.lo AS min_score, p.hi AS max_score
FROM dim_measure d LEFT JOIN p USING (measure_id)""",
    "hospitals_without_facts": """
SELECT facility_id, name, state, type, overall_rating FROM dim_hospital h
WHERE NOT EXISTS (SELECT 1 FROM fact_hospital_measures f WHERE f.facility_id = h.facility_id)""",
    "national_comparison_mix": """
SELECT category, compared_to_national, CAST(count(*) AS BIGINT) AS fact_count,
       count(*) / sum(count(*)) OVER (PARTITION BY category)::DOUBLE AS share
FROM fact_m GROUP BY category, compared_to_national""",
    "region_category_scores": """
, nat AS (SELECT category, avg(score) AS national_avg_score FROM fact_m GROUP BY category),
s AS (SELECT g.region, f.category, count(DISTINCT f.facility_id) AS hc, count(*) AS n, avg(f.score) AS avg_score
      FROM fact_m f JOIN dim_hospital h USING (facility_id) JOIN dim_geography g ON g.state = h.state
      GROUP BY 1, 2)
SELECT s.region, s.category, CAST(s.hc AS BIGINT) AS hospital_count, CAST(s.n AS BIGINT) AS measure_record_count,
       s.avg_score, nat.national_avg_score, s.avg_score - nat.national_avg_score AS difference
FROM s JOIN nat USING (category)""",
    "type_ownership_profile": """
SELECT h.type, h.ownership, CAST(count(*) AS BIGINT) AS hospital_count,
       avg(h.overall_rating)::DOUBLE AS avg_overall_rating,
       CAST(count(c.composite) AS BIGINT) AS hospitals_with_facts, avg(c.composite) AS avg_composite_score
FROM dim_hospital h LEFT JOIN composites c USING (facility_id) GROUP BY h.type, h.ownership""",
    "category_trend_by_year": """
SELECT category, CAST(year(start_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS measure_record_count,
       CAST(count(DISTINCT facility_id) AS BIGINT) AS hospital_count, avg(score) AS avg_score
FROM fact_m GROUP BY 1, 2""",
    "hospital_categories": """
SELECT facility_id, category, CAST(count(*) AS BIGINT) AS measure_record_count, avg(score) AS avg_score
FROM fact_m GROUP BY 1, 2""",
    "dashboard_metrics": f"""
, er_ids AS (SELECT measure_id FROM dim_measure WHERE category = 'Timely Care'
             AND (lower(measure_name) LIKE '%emergency%' OR lower(measure_name) LIKE '%ed%'
                  OR lower(measure_name) LIKE '%wait%')),
hf AS (SELECT g.region, h.facility_id, h.overall_rating FROM dim_hospital h
       LEFT JOIN dim_geography g ON g.state = h.state),
ff AS (SELECT f.*, hf.region, f.measure_id IN (SELECT measure_id FROM er_ids) AS er
       FROM fact_m f JOIN hf USING (facility_id)),
r AS (SELECT region, count(*) AS n, avg(score) AS m,
             avg(score) FILTER (WHERE er) AS er_m,
             avg(score) FILTER (WHERE category = 'Patient Experience') AS pe_m,
             avg(score) FILTER (WHERE category = 'Readmissions and Deaths') AS rd_m
      FROM ff GROUP BY region),
hr AS (SELECT region, count(*) AS hc, avg(overall_rating) AS rating FROM hf GROUP BY region),
cr AS (SELECT hf.region, avg(c.composite) AS comp FROM composites c JOIN hf USING (facility_id)
       GROUP BY hf.region),
nat AS (SELECT avg(score) AS m FROM fact_hospital_measures)
SELECT hr.region, CAST(hr.hc AS BIGINT) AS total_hospitals,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS total_measure_records,
       hr.rating::DOUBLE AS avg_overall_rating, r.m AS avg_measure_score,
       nat.m AS national_avg_measure_score, r.m - nat.m AS difference_from_national,
       {_flag_sign('r.m - nat.m')} AS benchmark_flag, r.er_m AS avg_er_wait_score,
       r.pe_m AS avg_patient_experience_score, r.rd_m AS avg_readmission_score,
       cr.comp AS avg_composite_score
FROM hr LEFT JOIN r USING (region) LEFT JOIN cr USING (region) CROSS JOIN nat""",
    "rating_score_correlation": """
, hc AS (SELECT facility_id, category, avg(score) AS m FROM fact_m GROUP BY 1, 2)
SELECT category, CAST(count(*) AS BIGINT) AS n_hospitals,
       CASE WHEN count(*) >= 2 AND var_pop(h.overall_rating) > 0 AND var_pop(hc.m) > 0
            THEN corr(h.overall_rating, hc.m) END AS correlation
FROM hc JOIN dim_hospital h USING (facility_id) WHERE h.overall_rating IS NOT NULL
GROUP BY category""",
}


def _profile_sql(tables: tuple[str, ...]) -> str:
    parts = [
        f"""SELECT {_q(t)} AS source, column_name, v, (SELECT count(*) FROM {t}) AS row_count FROM (
  SELECT column_name, v
  FROM {t} UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))"""
        for t in tables
    ]
    cells = "\n  UNION ALL\n  ".join(parts)
    missing = f"(v IS NULL OR v IN ({_TOKENS}))"
    return f"""WITH cells AS (
  {cells}
)
SELECT source, column_name, CAST(max(row_count) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE NOT {missing}) AS BIGINT) AS non_missing,
       CAST(count(DISTINCT v) FILTER (WHERE NOT {missing}) AS BIGINT) AS distinct_values
FROM cells GROUP BY source, column_name"""


def _mapping_sql() -> str:
    rows = []
    specs = [(HOSPITAL_SOURCE, HOSPITAL_TARGETS)] + [(m.table, MEASURE_TARGETS) for m in MEASURE_SOURCES]
    for source, targets in specs:
        for t in targets:
            for priority, alias in enumerate(t.aliases):
                rows.append(f"({_q(source)}, {_q(t.name)}, {_q(alias)}, {priority}, "
                            f"{'true' if t.required else 'false'})")
    sources = ", ".join(_q(s) for s, _ in specs)
    return f"""WITH aliases(source, target, alias, priority, required) AS (VALUES {", ".join(rows)}),
cols AS (
  SELECT table_name AS source,
         trim(regexp_replace(lower(column_name), '[^0-9a-z]+', '_', 'g'), '_') AS column_name
  FROM information_schema.columns WHERE table_name IN ({sources})),
pick AS (
  SELECT a.source, a.target, a.required,
         min_by(a.alias, a.priority) FILTER (WHERE c.column_name IS NOT NULL) AS source_column
  FROM aliases a LEFT JOIN cols c ON c.source = a.source AND c.column_name = a.alias
  GROUP BY a.source, a.target, a.required),
usable AS (
  SELECT source, bool_and(NOT required OR source_column IS NOT NULL) AS ok FROM pick GROUP BY source)
SELECT p.source, p.target, p.source_column, p.required,
       CASE WHEN p.source = {_q(HOSPITAL_SOURCE)} THEN true ELSE u.ok END AS usable
FROM pick p JOIN usable u USING (source)"""


# Alias resolution per raw source, from the raw views' column names.
SOURCE_COLUMN_MAPPING_SQL = _mapping_sql()


def _constraints_sql() -> str:
    parts = []

    def add(rule: str, sql: str) -> None:
        parts.append(f"SELECT {_q(rule)} AS rule, CAST(({sql}) AS BIGINT) AS violations")

    def dup(table: str, keys: str) -> str:
        return (f"SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} "
                f"GROUP BY {keys} HAVING count(*) > 1)")

    for spec in WAREHOUSE_TABLES:
        add(f"primary_key:{spec.name}", dup(spec.name, spec.key))
    add("unique:dim_time.full_date", dup("dim_time", "full_date"))
    add("unique:fact_hospital_measures.natural_key",
        dup("fact_hospital_measures", "facility_id, measure_id, start_date, end_date"))
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        add(f"foreign_key:{child}.{ccol}",
            f"SELECT count(*) FROM {child} c WHERE c.{ccol} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})")
    regions = ", ".join(_q(r) for r in REGIONS)
    cats = ", ".join(_q(c) for c in CATEGORIES)
    checks = {
        "dim_geography": [("check:dim_geography.region", f"region NOT IN ({regions})")],
        "dim_hospital": [("check:dim_hospital.overall_rating", "overall_rating NOT BETWEEN 1 AND 5")],
        "dim_measure": [("check:dim_measure.category", f"category NOT IN ({cats})")],
        "dim_time": [("check:dim_time.quarter", "quarter NOT BETWEEN 1 AND 4"),
                     ("check:dim_time.month", "month NOT BETWEEN 1 AND 12")],
        "fact_hospital_measures": [
            ("check:fact_hospital_measures.sample_size", "sample_size < 0"),
            ("check:fact_hospital_measures.denominator", "denominator < 0"),
            ("check:fact_hospital_measures.dates", "start_date > end_date"),
        ],
    }
    for spec in WAREHOUSE_TABLES:
        rules = list(checks.get(spec.name, []))
        rules += [(f"not_null:{spec.name}.{c.name}", f"{c.name} IS NULL")
                  for c in spec.columns if c.not_null]
        rules += [(f"length:{spec.name}.{c.name}", f"length({c.name}) > {c.length}")
                  for c in spec.columns if c.length is not None]
        for rule, cond in rules:
            add(rule, f"SELECT count(*) FILTER (WHERE COALESCE({cond}, false)) FROM {spec.name}")
    return WAREHOUSE_CTES + "\n" + "\nUNION ALL\n".join(parts)


# Violation count of every warehouse constraint over the rebuilt tables.
WAREHOUSE_CONSTRAINT_CHECK_SQL = _constraints_sql()

# Rows written by the whole job: the five tables and both reject outputs.
WAREHOUSE_REFRESH_SQL = WAREHOUSE_CTES + """
SELECT 'dim_geography' AS table_name, (SELECT count(*) FROM dim_geography)::BIGINT AS row_count
UNION ALL SELECT 'dim_hospital', (SELECT count(*) FROM dim_hospital)
UNION ALL SELECT 'dim_measure', (SELECT count(*) FROM dim_measure)
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dim_time)
UNION ALL SELECT 'fact_hospital_measures', (SELECT count(*) FROM fact_hospital_measures)
UNION ALL SELECT 'rejected_dim_hospital', (SELECT count(*) FROM rejected_hospitals)
UNION ALL SELECT 'rejected_fact_hospital_measures', (SELECT count(*) FROM rejected_facts)"""

# Column profile of the five raw sources, straight from the raw views.
RAW_SOURCE_PROFILE_SQL = _profile_sql(
    ("hospital_info", "timely_effective_care", "complications_deaths", "patient_survey",
     "unplanned_visits"))


def reference_queries() -> dict[str, str]:
    """Complete DuckDB SQL per query name."""
    out = {name: WAREHOUSE_CTES + body for name, body in _BODIES.items()}
    out["raw_source_profile"] = RAW_SOURCE_PROFILE_SQL
    out["source_column_mapping"] = SOURCE_COLUMN_MAPPING_SQL
    out["warehouse_constraint_check"] = WAREHOUSE_CONSTRAINT_CHECK_SQL
    return out
