"""Reference DuckDB SQL queries that compute the expected results for the indicator job tests."""

from collections.abc import Sequence

from tenderloom.plans.indicators.risk import INDICATORS
from tenderloom.plans.sql import lookup_value

_SELECTED_INDICATORS = "(SELECT * FROM indicator_catalog WHERE visible_on_platform = 'y' OR slug = 'topsis-score')"

IMPORTED_CATALOG = f"""
SELECT slug, title, description, category, unit_name, data_source,
    (SELECT min(slug) FROM {_SELECTED_INDICATORS} AS parent WHERE parent.title = nullif(entry.parent_title, '')) AS parent_slug,
    visible_on_platform IS NOT DISTINCT FROM 'y' AS visible
FROM {_SELECTED_INDICATORS} AS entry
"""

INDICATOR_TREE = """
WITH RECURSIVE linked AS (
    SELECT slug, coalesce(parent_title, '') = '' AS is_root,
        (SELECT min(slug) FROM indicator_catalog parent WHERE parent.title = nullif(entry.parent_title, ''))
            AS parent_slug
    FROM indicator_catalog entry
),
lineage(slug, steps) AS (
    SELECT slug, [slug] FROM linked WHERE is_root
    UNION ALL
    SELECT linked.slug, list_append(steps, linked.slug) FROM lineage JOIN linked ON parent_slug = lineage.slug
)
SELECT slug, parent_slug, (len(steps) - 1)::INTEGER AS depth, steps[1] AS root_slug,
    list_aggregate(steps, 'string_agg', '/') AS slug_path,
    NOT EXISTS (SELECT 1 FROM linked child WHERE child.parent_slug = linked.slug) AS is_leaf
FROM linked LEFT JOIN lineage USING (slug)
"""

DELIVERED_VALUES = f"""(
    SELECT * FROM indicator_readings
    UNPIVOT (reading FOR slug IN (COLUMNS(* EXCLUDE (row_id, region_code, time_period))))
    WHERE isfinite(reading) AND slug IN (SELECT slug FROM {_SELECTED_INDICATORS})
        AND regexp_full_match(time_period, '[0-9]{{4}}_(0[1-9]|1[0-2])') AND time_period NOT LIKE '0000%'
        AND nullif(region_code, '') IN (SELECT props.district_code FROM boundary_features WHERE layer = 'districts')
)"""

INDICATOR_VALUES = f"""
SELECT region_code, time_period, slug, try_strptime(time_period, '%Y_%m')::DATE AS period_start,
    arg_max(reading, row_id) AS reading
FROM {DELIVERED_VALUES}
GROUP BY ALL
"""

_DISTRICTS = """(
    SELECT * FROM (
        SELECT DISTINCT ON (props.district_code) props.district_code, props.district_name, props.dept_code
        FROM boundary_features WHERE layer = 'districts' AND props.district_code <> '' ORDER BY row_id DESC
    ) JOIN (
        SELECT DISTINCT ON (props.dept_code) props.dept_code, props.dept_name
        FROM boundary_features WHERE layer = 'departments' AND props.dept_code <> '' ORDER BY row_id DESC
    ) USING (dept_code)
)"""

DISTRICT_TABLE = f"""
SELECT district_code, district_name, dept_code, dept_name, '2026_03' AS time_period,
    {", ".join(f"min(reading) FILTER (slug = '{slug}') AS {slug}" for slug in INDICATORS)}
FROM {_DISTRICTS}
LEFT JOIN ({INDICATOR_VALUES}) AS v ON region_code = district_code AND v.time_period = '2026_03'
GROUP BY ALL
"""

MONTHLY_SERIES = f"""
WITH readings AS ({INDICATOR_VALUES})
SELECT region_code, slug, strftime(period_start, '%Y_%m') AS time_period, reading,
    lag(reading) OVER (PARTITION BY region_code, slug ORDER BY period_start) AS previous_reading,
    reading - previous_reading AS monthly_change
FROM (
    SELECT region_code, slug,
        unnest(generate_series(min(period_start), max(period_start), INTERVAL 1 MONTH))::DATE AS period_start
    FROM readings GROUP BY region_code, slug
)
LEFT JOIN readings USING (region_code, slug, period_start)
"""

RUNNING_TOTALS = f"""
SELECT region_code, slug, time_period, reading,
    sum(reading) OVER (PARTITION BY region_code, slug ORDER BY period_start) AS running_total, fiscal_year,
    sum(reading) OVER (PARTITION BY region_code, slug, fiscal_year ORDER BY period_start) AS fiscal_total
FROM (SELECT *, year(period_start - INTERVAL 6 MONTH)::INTEGER AS fiscal_year FROM ({INDICATOR_VALUES}))
"""

REGION_SUMMARIES = f"""
WITH readings AS ({INDICATOR_VALUES})
SELECT geo_type, code, time_period, slug, count(*) AS districts, sum(reading) AS total, avg(reading) AS mean,
    min(reading) AS lowest, max(reading) AS highest
FROM (
    SELECT 'STATE' AS geo_type, 'PY' AS code, * FROM readings
    UNION ALL
    SELECT 'DISTRICT', dept_code, readings.* FROM readings JOIN {_DISTRICTS} ON district_code = region_code
)
GROUP BY ALL
"""


def _topsis_sql(criteria_sql: str, num_criteria: int) -> str:
    """Build a TOPSIS scoring subquery over rows of ``region_code, time_period, score, criterion, riskiness``."""
    return f"""(
        SELECT region_code, time_period, score,
            coalesce(sqrt(sum(low)) / nullif(sqrt(sum(low)) + sqrt(sum(high)), 0), 0.5) AS closeness
        FROM (
            SELECT *, (scaled - min(scaled) OVER peers) ** 2 AS low, (scaled - max(scaled) OVER peers) ** 2 AS high
            FROM (
                SELECT *, coalesce(
                    riskiness / nullif(sqrt(sum(riskiness ** 2) OVER (PARTITION BY time_period, criterion)), 0), 0
                ) AS scaled
                FROM (
                    SELECT * FROM ({criteria_sql})
                    QUALIFY count(*) OVER (PARTITION BY region_code, time_period, score) = {num_criteria}
                )
            )
            WINDOW peers AS (PARTITION BY time_period, criterion)
        )
        GROUP BY ALL
    )"""


def _score_columns_sql(score_names: Sequence[str]) -> str:
    return ", ".join(
        f"min(closeness) FILTER (score = '{name}') AS {name}" for name in score_names
    )


_INDICATOR_CRITERIA = """
    SELECT region_code, time_period, score, slug AS criterion, reading * direction AS riskiness
    FROM readings JOIN (VALUES
        ('threat', 'heat', 1), ('threat', 'rainfall', -1), ('threat', 'greenness', -1),
        ('assets', 'residents', 1), ('assets', 'dwellings', 1), ('assets', 'woodland', 1),
        ('fragility', 'dependants', 1), ('fragility', 'seniors', 1), ('fragility', 'hardship', 1),
        ('unreadiness', 'brigades', -1), ('unreadiness', 'funding', -1), ('unreadiness', 'responders', -1)
    ) AS criteria(score, slug, direction) USING (slug)
"""
_FACTOR_CRITERIA = """
    SELECT region_code, time_period, 'risk_score' AS score, factors.score AS criterion, closeness AS riskiness
    FROM factors
"""

RISK_SCORES = f"""
WITH readings AS ({INDICATOR_VALUES}), factors AS {_topsis_sql(_INDICATOR_CRITERIA, 3)}
SELECT region_code, time_period, {_score_columns_sql(["threat", "assets", "fragility", "unreadiness", "risk_score"])}
FROM (SELECT DISTINCT region_code, time_period FROM readings)
LEFT JOIN (SELECT * FROM factors UNION ALL SELECT * FROM {_topsis_sql(_FACTOR_CRITERIA, 4)})
    USING (region_code, time_period)
GROUP BY ALL
"""


def _label(locale: str) -> str:
    locale_filter = f"entry.ref_code = '{locale}' AND entry.title <> ''"
    return lookup_value("risk_label", "risk_class::VARCHAR", condition=locale_filter)


RISK_CLASSES = f"""
SELECT * EXCLUDE (wanted, fallback), coalesce(wanted, fallback) AS risk_label,
    CASE WHEN wanted IS NOT NULL THEN 'gn' WHEN fallback IS NOT NULL THEN 'en' END AS label_locale
FROM (
    SELECT *, {_label("gn")} AS wanted, {_label("en")} AS fallback
    FROM (
        SELECT region_code, time_period, risk_score,
            if(risk_score = 1, 5, floor(risk_score * 5) + 1)::INTEGER AS risk_class
        FROM ({RISK_SCORES})
    )
)
"""

DEPARTMENT_PROFILES = f"""
WITH departments AS (
    SELECT props.dept_code, arg_max_null(props.dept_name, row_id) AS dept_name
    FROM boundary_features WHERE layer = 'departments' AND props.dept_code <> '' GROUP BY ALL
), scores AS (
    FROM ({RISK_SCORES}) WHERE time_period = '2026_03' AND risk_score IS NOT NULL
), profiles AS (
    SELECT dept_code, departments.dept_name, '2026_03' AS time_period, count(district_code) AS districts,
        count(risk_score) AS scored_districts, avg(threat) AS threat, avg(assets) AS assets,
        avg(fragility) AS fragility, avg(unreadiness) AS unreadiness, avg(risk_score) AS risk_score,
        first(region_code ORDER BY round(scores.risk_score, 9) DESC, region_code)
            FILTER (scores.risk_score IS NOT NULL) AS riskiest_district
    FROM departments LEFT JOIN {_DISTRICTS} USING (dept_code) LEFT JOIN scores ON region_code = district_code
    GROUP BY dept_code, departments.dept_name
)
SELECT * EXCLUDE (riskiest_district),
    CASE WHEN risk_score IS NOT NULL THEN rank() OVER (ORDER BY round(risk_score, 9) DESC) END::INTEGER AS risk_rank,
    riskiest_district
FROM profiles
"""
