"""The postings reports written independently as DuckDB SQL over the raw tables.

Each constant computes what the job of the same name in ``postingkit.jobs``
returns, with the tables registered as views under their own names
(``postings``, ``agencies``).  They serve as checks of the Spark jobs: the two
engines share no code.  DuckDB differs from Spark in a few places, handled here:
rounding goes through DECIMAL, the median through an explicit rank, regex
replacement takes the 'g' flag, and whole-word search avoids look-behind.
"""

from __future__ import annotations


def _date(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({t}, '(?s)^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([T ].*)?$') "
        f"THEN try_cast(lpad(regexp_extract({t}, '^([0-9]+)-([0-9]+)-([0-9]+)', 1), 4, '0') || '-' || "
        f"lpad(regexp_extract({t}, '^([0-9]+)-([0-9]+)-([0-9]+)', 2), 2, '0') || '-' || "
        f"lpad(regexp_extract({t}, '^([0-9]+)-([0-9]+)-([0-9]+)', 3), 2, '0') AS DATE) END"
    )


def _mean2(x: str) -> str:
    """Mean of ``x`` as the nearest double to the exact quotient, rounded half up on its shortest decimal form."""
    whole = f"sum(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,16)))"
    digits = f"replace(CAST(CAST({whole} AS DECIMAL(38,16)) AS VARCHAR), '.', '')"
    units = f"CAST({digits} AS HUGEINT) // count({x})"
    text = f"lpad(CAST({units} AS VARCHAR), 38, '0')"
    mean = f"CAST({text}[:-17] || '.' || {text}[-16:] AS DOUBLE)"
    return f"CAST(round(CAST(CAST({mean} AS VARCHAR) AS DECIMAL(38,16)), 2) AS DOUBLE)"


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


_EDU = (
    "CASE WHEN contains(lower(minimum_qual_requirements), 'phd') THEN 'PhD' "
    "WHEN contains(lower(minimum_qual_requirements), 'doctorate') THEN 'Doctorate' "
    "WHEN contains(lower(minimum_qual_requirements), 'master') THEN 'Masters' "
    "WHEN contains(lower(minimum_qual_requirements), 'graduate') THEN 'Graduate' "
    "WHEN contains(lower(minimum_qual_requirements), 'bachelor') THEN 'Bachelors' "
    "WHEN contains(lower(minimum_qual_requirements), 'associate') THEN 'Associates' "
    "WHEN contains(lower(minimum_qual_requirements), 'vocational') THEN 'Vocational' "
    "WHEN contains(lower(minimum_qual_requirements), 'high school') THEN 'HighSchool' "
    "ELSE 'Other' END"
)
_RANK = (
    "CAST(CASE education_level WHEN 'PhD' THEN 6 WHEN 'Doctorate' THEN 6 WHEN 'Masters' THEN 5 "
    "WHEN 'Graduate' THEN 5 WHEN 'Bachelors' THEN 4 WHEN 'Associates' THEN 2 WHEN 'Vocational' THEN 1 "
    "WHEN 'HighSchool' THEN 1 ELSE 0 END AS INTEGER)"
)
_CITY = (
    "regexp_matches(lower(work_location), "
    "'(^|[^\\p{L}\\p{Nd}_])(manhattan|nyc|new york|bronx|brooklyn|queens|staten island|ny ny|ny, ny)"
    "($|[^\\p{L}\\p{Nd}_])')"
)

_PARSED = f"SELECT * REPLACE ({_date('posting_date')} AS posting_date, {_date('post_until')} AS post_until)"
_VALID = (
    f"posting_date IS NOT NULL AND {_present('salary_range_from')} AND {_present('salary_range_to')} "
    "AND salary_range_to >= salary_range_from"
)

_ENRICHED_CTE = f"""
WITH dedup AS (SELECT DISTINCT * FROM postings),
parsed AS ({_PARSED} FROM dedup),
clean AS (SELECT * FROM parsed WHERE {_VALID}),
labelled AS (SELECT *, (salary_range_from + salary_range_to) / 2.0 AS avg_salary, {_EDU} AS education_level
             FROM clean),
enriched AS (SELECT *, {_RANK} AS edu_rank FROM labelled)
"""

_TOKENS_CTE = _ENRICHED_CTE + """,
split AS (SELECT job_id, posting_type, posting_updated, job_category, work_location, salary_frequency, avg_salary,
                 unnest(string_split_regex(lower(preferred_skills), '[,;/|]+')) AS raw_skill
          FROM enriched WHERE preferred_skills IS NOT NULL),
cleaned AS (SELECT * EXCLUDE (raw_skill),
                   regexp_replace(trim(raw_skill, ' '), '[‘’“”–—,.()\\[\\]:]', '', 'g') AS skill FROM split),
tokens AS (SELECT * FROM cleaned
           WHERE length(skill) >= 2
             AND regexp_matches(skill, '(?s)^[a-zA-Z][^\\n\\r\\x{85}\\x{2028}\\x{2029}]*.$')
             AND skill NOT IN ('ability', 'and', 'demonstrated', 'etc', 'excellent', 'experience', 'good',
                               'including', 'knowledge', 'or', 'preferred', 'required', 'responsibilities',
                               'skills', 'strong', 'with', 'year', 'years'))
"""

DROP_DUPLICATES = "SELECT DISTINCT * FROM postings"

PARSE_DATES = f"{_PARSED} FROM postings"

REQUIRE_VALUES = (
    f"SELECT * FROM ({_PARSED} FROM postings) WHERE posting_date IS NOT NULL "
    f"AND {_present('salary_range_from')} AND {_present('salary_range_to')}"
)

VALID_SALARY_RANGE = (
    f"SELECT * FROM postings WHERE {_present('salary_range_from')} AND {_present('salary_range_to')} "
    "AND salary_range_to >= salary_range_from"
)

CLEAN_POSTINGS = f"WITH dedup AS (SELECT DISTINCT * FROM postings) SELECT * FROM ({_PARSED} FROM dedup) WHERE {_VALID}"

REJECTED_POSTINGS = f"""
WITH dedup AS (SELECT DISTINCT * FROM postings),
r AS (SELECT *, CASE WHEN {_date('posting_date')} IS NULL THEN 'bad_posting_date'
                     WHEN NOT {_present('salary_range_from')} THEN 'missing_salary_from'
                     WHEN NOT {_present('salary_range_to')} THEN 'missing_salary_to'
                     WHEN NOT (salary_range_to >= salary_range_from) THEN 'inverted_salary_range' END AS reason
      FROM dedup)
SELECT * FROM r WHERE reason IS NOT NULL
"""

LATEST_POSTING_VERSIONS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, posting_type ORDER BY posting_updated DESC) AS rn
  FROM postings)
WHERE rn = 1
"""

UNKNOWN_AGENCIES = """
WITH dedup AS (SELECT DISTINCT * FROM postings),
counts AS (SELECT agency, count(*) AS rows FROM dedup GROUP BY agency),
registry AS (SELECT DISTINCT lower(regexp_replace(regexp_replace(agency_name, '^\\s+|\\s+$', '', 'g'),
                                                 '\\s+', ' ', 'g')) AS name FROM agencies)
SELECT agency, rows FROM counts
WHERE agency IS NULL OR lower(regexp_replace(regexp_replace(agency, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
      NOT IN (SELECT name FROM registry)
"""

ENRICH_POSTINGS = _ENRICHED_CTE + "SELECT * FROM enriched"

SALARY_MIDPOINT = _ENRICHED_CTE + (
    "SELECT job_id, posting_type, posting_updated, salary_range_from, salary_range_to, avg_salary FROM enriched"
)

EDUCATION_LEVEL = _ENRICHED_CTE + (
    "SELECT job_id, posting_type, posting_updated, minimum_qual_requirements, education_level FROM enriched"
)

EDUCATION_RANK = _ENRICHED_CTE + "SELECT job_id, posting_type, posting_updated, education_level, edu_rank FROM enriched"

LOCATION_FILTER = _ENRICHED_CTE + (
    f"SELECT job_id, posting_type, posting_updated, work_location FROM enriched WHERE {_CITY}"
)

SKILL_TOKENS = _TOKENS_CTE + "SELECT job_id, posting_type, posting_updated, skill, avg_salary FROM tokens"

SKILL_SALARY_ALL = _TOKENS_CTE + """
SELECT skill, count(*) AS occurrences,
       count(DISTINCT (job_id, posting_type, posting_updated)) AS postings,
       avg(avg_salary) AS mean_salary
FROM tokens GROUP BY skill
"""

EDUCATION_MIX_BY_CATEGORY = _ENRICHED_CTE + """
SELECT job_category, education_level, count(*) AS job_count,
       count(*) / sum(count(*)) OVER (PARTITION BY job_category) AS share
FROM enriched GROUP BY job_category, education_level
"""

SALARY_BY_EDUCATION = _ENRICHED_CTE + """
SELECT education_level, min(edu_rank) AS edu_rank, count(*) AS job_count, avg(avg_salary) AS mean_salary,
       min(avg_salary) AS min_salary, max(avg_salary) AS max_salary
FROM enriched GROUP BY education_level
"""

TOP_CATEGORIES = _ENRICHED_CTE + f"""
SELECT job_category, count(*) AS job_count, {_mean2('avg_salary')} AS avg_sal
FROM enriched GROUP BY job_category
ORDER BY job_count DESC, job_category ASC NULLS LAST LIMIT 10
"""

CATEGORY_CHART_SERIES = f"SELECT job_category, job_count FROM ({TOP_CATEGORIES})"

TOP_AGENCIES = _ENRICHED_CTE + f"""
SELECT agency, count(*) AS job_count, {_mean2('avg_salary')} AS avg_sal
FROM enriched GROUP BY agency
ORDER BY job_count DESC, agency ASC NULLS LAST LIMIT 10
"""

_MEDIAN_CTE = """,
ordered AS (SELECT job_category, avg_salary,
                   row_number() OVER (PARTITION BY job_category ORDER BY avg_salary) AS pos,
                   count(*) OVER (PARTITION BY job_category) AS n
            FROM enriched),
medians AS (SELECT job_category, avg_salary AS median_salary FROM ordered WHERE pos = (n + 1) // 2)
"""

SALARY_DISTRIBUTION_EXACT = _ENRICHED_CTE + _MEDIAN_CTE + f"""
SELECT s.job_category, s.min_salary, s.max_salary, s.avg_salary, m.median_salary
FROM (SELECT job_category, min(avg_salary) AS min_salary, max(avg_salary) AS max_salary,
             {_mean2('avg_salary')} AS avg_salary
      FROM enriched GROUP BY job_category) s
JOIN medians m ON s.job_category IS NOT DISTINCT FROM m.job_category
ORDER BY s.avg_salary DESC, s.job_category ASC NULLS LAST
"""

SALARY_DISTRIBUTION = SALARY_DISTRIBUTION_EXACT

SALARY_DECILES_APPROX = _ENRICHED_CTE + """,
ordered AS (SELECT job_category, avg_salary,
                   row_number() OVER (PARTITION BY job_category ORDER BY avg_salary) AS pos,
                   count(*) OVER (PARTITION BY job_category) AS n
            FROM enriched),
deciles AS (SELECT unnest(range(1, 10)) AS decile)
SELECT o.job_category, CAST(d.decile AS INTEGER) AS decile, o.avg_salary AS value
FROM ordered o JOIN deciles d
  ON o.pos = greatest(1, CAST(ceil((CAST(d.decile AS DOUBLE) / 10.0) * CAST(o.n AS DOUBLE)) AS BIGINT))
"""

_CORR = (
    "CASE WHEN regr_sxx(avg_salary, edu_rank) * regr_syy(avg_salary, edu_rank) > 0 THEN "
    "greatest(-1.0, least(1.0, regr_sxy(avg_salary, edu_rank) / "
    "sqrt(regr_sxx(avg_salary, edu_rank) * regr_syy(avg_salary, edu_rank)))) END"
)

EDUCATION_SALARY_CORR = _ENRICHED_CTE + f"SELECT {_CORR} AS edu_salary_corr FROM enriched WHERE edu_rank > 0"

EDUCATION_SALARY_CORR_BY_CATEGORY = _ENRICHED_CTE + f"""
SELECT job_category, count(*) AS rows, {_CORR} AS edu_salary_corr
FROM enriched WHERE edu_rank > 0 GROUP BY job_category
"""

_RANKED_AGENCY = """,
ranked AS (SELECT agency, business_title, avg_salary,
                  row_number() OVER (PARTITION BY agency
                                     ORDER BY avg_salary DESC, business_title ASC NULLS LAST) AS rnk
           FROM enriched)
"""

TOP_POSTING_PER_AGENCY = _ENRICHED_CTE + _RANKED_AGENCY + """
SELECT agency, business_title, avg_salary FROM ranked WHERE rnk = 1
ORDER BY avg_salary DESC, agency ASC NULLS LAST
"""

TOP_POSTINGS_PER_AGENCY = _ENRICHED_CTE + _RANKED_AGENCY + """
SELECT agency, CAST(rnk AS INTEGER) AS rank, business_title, avg_salary FROM ranked WHERE rnk <= 3
"""


def _recent(key: str, cutoff: str) -> str:
    return _ENRICHED_CTE + f"""
SELECT {key}, {_mean2('avg_salary')} AS rolling_avg
FROM enriched WHERE posting_date >= {cutoff}
GROUP BY {key}
ORDER BY rolling_avg DESC, {key} ASC NULLS LAST
"""


_LATEST_CUTOFF = "(SELECT max(posting_date) FROM enriched) - INTERVAL 24 MONTH"

RECENT_SALARY_BY_AGENCY = _recent("agency", _LATEST_CUTOFF)
RECENT_SALARY_BY_CATEGORY = _recent("job_category", _LATEST_CUTOFF)
RECENT_SALARY_BY_AGENCY_AS_OF = _recent("agency", "DATE '2023-06-30' - INTERVAL 24 MONTH")

TOP_SKILLS = _TOKENS_CTE + f"""
SELECT skill, {_mean2('avg_salary')} AS skill_val
FROM tokens WHERE {_CITY}
GROUP BY skill
ORDER BY skill_val DESC, skill ASC LIMIT 10
"""

TOP_SKILLS_PER_CATEGORY = _TOKENS_CTE + f""",
means AS (SELECT job_category, skill, {_mean2('avg_salary')} AS skill_val
          FROM tokens WHERE {_CITY} GROUP BY job_category, skill),
ranked AS (SELECT *, row_number() OVER (PARTITION BY job_category ORDER BY skill_val DESC, skill ASC) AS rank
           FROM means)
SELECT job_category, CAST(rank AS INTEGER) AS rank, skill, skill_val FROM ranked WHERE rank <= 10
"""

MONTHLY_POSTINGS_BY_CATEGORY = _ENRICHED_CTE + """
SELECT CAST(date_trunc('month', posting_date) AS DATE) AS month, job_category,
       count(*) AS job_count, avg(avg_salary) AS mean_salary
FROM enriched GROUP BY 1, 2
"""

AGENCY_CATEGORY_COUNTS = _ENRICHED_CTE + """
SELECT agency, job_category, count(*) AS job_count, avg(avg_salary) AS mean_salary
FROM enriched GROUP BY agency, job_category
"""

AGENCY_SALARY_SUMMARY = _ENRICHED_CTE + _RANKED_AGENCY + f""",
totals AS (SELECT agency, count(*) AS job_count, {_mean2('avg_salary')} AS mean_salary
           FROM enriched GROUP BY agency),
recent AS (SELECT agency, {_mean2('avg_salary')} AS rolling_avg FROM enriched
           WHERE posting_date >= {_LATEST_CUTOFF} GROUP BY agency)
SELECT t.agency, t.job_count, t.mean_salary, r.rolling_avg, b.business_title AS top_title, b.avg_salary AS top_salary
FROM totals t
LEFT JOIN recent r ON t.agency IS NOT DISTINCT FROM r.agency
LEFT JOIN (SELECT * FROM ranked WHERE rnk = 1) b ON t.agency IS NOT DISTINCT FROM b.agency
"""

SALARY_BY_CATEGORY_AND_FREQUENCY = _ENRICHED_CTE + """
SELECT job_category, salary_frequency, count(*) AS job_count, avg(avg_salary) AS mean_salary,
       min(avg_salary) AS min_salary, max(avg_salary) AS max_salary
FROM enriched GROUP BY job_category, salary_frequency
"""

POSTING_REVISIONS = """
WITH v AS (SELECT DISTINCT job_id, posting_type, posting_updated, salary_range_to FROM postings),
r AS (SELECT *, row_number() OVER (PARTITION BY job_id, posting_type ORDER BY posting_updated) AS a,
                row_number() OVER (PARTITION BY job_id, posting_type ORDER BY posting_updated DESC) AS d
      FROM v)
SELECT job_id, posting_type, count(*) AS versions, min(posting_updated) AS first_updated,
       max(posting_updated) AS last_updated,
       max(salary_range_to) FILTER (WHERE a = 1) AS first_salary_to,
       max(salary_range_to) FILTER (WHERE d = 1) AS last_salary_to
FROM r GROUP BY job_id, posting_type
"""

LATE_LOADS_BY_AGENCY = """
WITH d AS (SELECT DISTINCT job_id, posting_type, posting_updated, agency, process_date FROM postings)
SELECT agency, CAST(date_trunc('month', CAST(process_date AS DATE)) AS DATE) AS load_month,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(process_date) - epoch_us(posting_updated) > 30 * 86400000000) AS late_rows,
       count(*) FILTER (WHERE epoch_us(process_date) - epoch_us(posting_updated) > 30 * 86400000000)
         / count(*) AS late_share
FROM d GROUP BY 1, 2
"""

SKILL_SALARY_BY_FREQUENCY = _TOKENS_CTE + """
SELECT skill, salary_frequency, count(*) AS occurrences,
       count(DISTINCT (job_id, posting_type, posting_updated)) AS postings,
       avg(avg_salary) AS mean_salary
FROM tokens GROUP BY skill, salary_frequency
"""

ANNUALIZED_SALARY_BY_CATEGORY = _ENRICHED_CTE + """,
units(salary_frequency, times) AS (VALUES ('Annual', 1), ('Hourly', 2080), ('Daily', 260)),
annual AS (SELECT job_category, (salary_range_from * times + salary_range_to * times) / 2.0 AS pay
           FROM enriched LEFT JOIN units USING (salary_frequency))
SELECT job_category, count(pay) AS job_count, count(*) - count(pay) AS unconverted,
       min(pay) AS min_salary, max(pay) AS max_salary, avg(pay) AS mean_salary
FROM annual GROUP BY job_category
"""

SKILL_PAIRS = _TOKENS_CTE + """,
named AS (SELECT DISTINCT job_id, posting_type, posting_updated, skill FROM tokens),
alone AS (SELECT skill, count(*) AS n FROM named GROUP BY skill),
pairs AS (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
          FROM named a JOIN named b USING (job_id, posting_type, posting_updated) WHERE a.skill < b.skill GROUP BY ALL)
SELECT skill_a, skill_b, postings,
       postings * (SELECT count(*) FROM (SELECT DISTINCT job_id, posting_type, posting_updated FROM named))::DOUBLE
       / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN alone a ON a.skill = skill_a JOIN alone b ON b.skill = skill_b
"""

OPEN_JOBS_BY_MONTH = f"""
WITH current AS (
  SELECT job_id, agency, {_date('posting_date')} AS day, {_date('post_until')} AS iso_end,
         CASE WHEN regexp_matches(trim(post_until), '^[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}$')
              THEN CAST(try_strptime(trim(post_until), '%d-%b-%Y') AS DATE) END AS named_end
  FROM (SELECT DISTINCT ON (job_id, posting_type) * FROM postings ORDER BY job_id, posting_type, posting_updated DESC)
),
dated AS (SELECT *, coalesce(iso_end, named_end) AS last_day FROM current WHERE day IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)) AS DATE) AS month FROM dated)
SELECT month, agency, count(DISTINCT job_id) FILTER (last_day IS NOT NULL) AS open_jobs,
       count(DISTINCT job_id) FILTER (last_day IS NULL) AS open_ended_jobs
FROM months JOIN dated ON day < month + INTERVAL 1 MONTH AND (last_day IS NULL OR (last_day >= month AND last_day >= day))
GROUP BY month, agency
"""

TOP_CATEGORIES_BY_EXPORT = f"""
WITH known AS (
    SELECT export_id, p.* FROM posting_exports JOIN (SELECT DISTINCT * FROM postings) p ON process_date <= exported_at
    QUALIFY row_number() OVER (PARTITION BY export_id, job_id, posting_type ORDER BY posting_updated DESC) = 1
), clean AS (SELECT *, (salary_range_from + salary_range_to) / 2.0 AS avg_salary FROM ({_PARSED} FROM known) WHERE {_VALID})
SELECT export_id, job_category, count(*) AS job_count, {_mean2('avg_salary')} AS avg_sal FROM clean GROUP BY export_id, job_category
QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY job_count DESC, job_category NULLS LAST) <= 10"""

DAYS_OPEN_BY_CATEGORY = f"""
WITH latest AS (
    SELECT DISTINCT ON (job_id, posting_type) * FROM postings ORDER BY job_id, posting_type, posting_updated DESC
), dated AS (
    SELECT job_category, {_date('posting_date')} AS start,
           coalesce({_date('post_until')}, TRY_CAST(try_strptime(trim(post_until), '%d-%b-%Y') AS DATE)) AS finish
    FROM latest WHERE {_date('posting_date')} IS NOT NULL
), seen AS (
    SELECT job_category, finish IS NOT NULL AND finish <= max(start) OVER () AS closed,
           date_diff('day', start, CASE WHEN closed THEN finish ELSE max(start) OVER () END) AS days, start, finish FROM dated
), times AS (SELECT * FROM seen WHERE finish IS NULL OR finish >= start), counts AS (
    SELECT a.job_category, a.days, count(*) FILTER (closed) AS ended,
           (SELECT count(*) FROM times b WHERE b.job_category IS NOT DISTINCT FROM a.job_category AND b.days >= a.days) AS at_risk
    FROM times a GROUP BY a.job_category, a.days
)
SELECT job_category, CAST(days AS INTEGER) AS days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY job_category ORDER BY days) AS share_open
FROM counts QUALIFY ended > 0"""
