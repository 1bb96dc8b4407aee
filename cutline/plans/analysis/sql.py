"""DuckDB reference queries for the analysis jobs. The tests compare each job's output with its query result."""

from collections.abc import Iterable
from itertools import combinations

from cutline.plans.data.sql import (
    ACCESS_COHORT_BUILD,
    ADMISSIONS_HISTORY_MASTER,
    FIRST_CHOICE_TABLE,
    GRADES,
    INSTITUTION_ENROLMENT_CLEAN,
    PROFILE_CLEAN,
    PROFILE_MASTER_BUILD,
    PROGRAMMES,
    REGIONS,
    SCHOOL_TYPES,
    SITTINGS,
    TESTS,
    listed,
    parse_nonzero_number,
    number,
    union_all,
)

ACADEMIC_WEIGHT = """(coalesce(pct_notas, 0) + coalesce(pct_ranking, 0) + coalesce(pct_leng, 0) + coalesce(pct_mate1, 0)
    + coalesce(pct_mate2, 0) + coalesce(greatest(nullif(pct_hycs, 0), nullif(pct_cien, 0)), 0))"""

WEIGHTED_SCORE = f"""(coalesce(pct_notas * ptje_nem, 0) + coalesce(pct_ranking * ptje_ranking, 0)
    + coalesce(pct_leng * clec, 0) + coalesce(pct_mate1 * mate1, 0) + coalesce(pct_mate2 * mate2, 0)
    + coalesce(greatest(nullif(pct_hycs, 0) * coalesce(hcsoc, 0), nullif(pct_cien, 0) * coalesce(cien, 0)), 0)
) / nullif({ACADEMIC_WEIGHT}, 0)"""

_QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3"
_NON_BLANK_ENROLMENT = (
    "SELECT * FROM institution_enrolment WHERE list_count([*COLUMNS(*)]) > 0"
)
_PROFILE_MEASURES = (*GRADES, *[f"{test}_reg_actual" for test in TESTS])


def _build_correlation_sql(a: str, b: str) -> str:
    return f"""count(*) AS n, CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
    FROM base WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""


def _build_outlier_flags_sql(values: str, keys: str) -> str:
    """Build a query that adds per-group quartiles of ``x``, IQR fences and an outlier flag to ``values``."""
    return f"""
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
           x < lower_fence - 1e-9 OR x > upper_fence + 1e-9 AS outlier
    FROM (SELECT *, quantile_cont(x, 0.25) OVER w AS q1, quantile_cont(x, 0.5) OVER w AS median,
                 quantile_cont(x, 0.75) OVER w AS q3
          FROM ({values}) WHERE x IS NOT NULL WINDOW w AS (PARTITION BY {keys}))"""


def _build_box_plot_sql(values: str, keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS n, least(q1, min(x) FILTER (NOT outlier)) AS whisker_low, q1, median, q3,
           greatest(q3, max(x) FILTER (NOT outlier)) AS whisker_high, count(*) FILTER (outlier) AS n_outliers
    FROM ({_build_outlier_flags_sql(values, keys)}) GROUP BY {keys}, q1, median, q3"""


def _histogram(values: str, keys: str, bins: int) -> str:
    return f"""
    WITH known AS (SELECT * FROM ({values}) WHERE x IS NOT NULL),
    spans AS (
        SELECT {keys}, min(x) - 0.5 * (min(x) = max(x))::INT AS lo, max(x) + 0.5 * (min(x) = max(x))::INT AS hi,
               count(*) AS total
        FROM known GROUP BY ALL
    ), hits AS (
        SELECT {keys}, least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1})::BIGINT AS bin, count(*) AS found
        FROM known JOIN spans USING ({keys}) GROUP BY ALL
    )
    SELECT {keys}, bin::INT AS bin, lo + bin * (hi - lo) / {bins} AS bin_start, coalesce(found, 0) AS n,
           n / (total * (hi - lo) / {bins}) AS density
    FROM (SELECT * FROM spans, range({bins}) steps(bin)) LEFT JOIN hits USING ({keys}, bin)"""


def _build_unpivot_sql(source: str, columns: Iterable[str], where: str = "true") -> str:
    return union_all(
        f"""SELECT '{source}' AS source, '{name}' AS column_name, {number(f"{name}::VARCHAR")} AS x
        FROM {source} WHERE {where}"""
        for name in columns
    )


NULL_PROFILE = f"""
WITH cells AS (
    SELECT 'applications_history' AS source, *
    FROM (SELECT COLUMNS(*) IS NULL FROM applications_history) UNPIVOT (absent FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'institution_enrolment', *
    FROM (SELECT COLUMNS(*) IS NULL FROM ({_NON_BLANK_ENROLMENT})) UNPIVOT (absent FOR column_name IN (COLUMNS(*)))
)
SELECT source, column_name, count(*) FILTER (absent) AS n_null, 100 * n_null / count(*) AS pct_null,
       CASE WHEN pct_null > 50 THEN 'high' WHEN pct_null > 20 THEN 'medium' ELSE 'low' END AS severity,
       row_number() OVER (PARTITION BY source ORDER BY n_null DESC, column_name)::INT AS position
FROM cells GROUP BY source, column_name HAVING n_null > 0
"""

DUPLICATE_REPORT = union_all(
    f"""SELECT '{source}' AS source, '{scope}' AS scope, coalesce(sum(copies), 0)::BIGINT AS n_rows,
           count(*) FILTER (copies > 1) AS n_groups, n_rows - count(*) FILTER (copies = 1) AS n_members,
           n_rows - count(*) AS n_extra
    FROM (SELECT *, count(*) AS copies FROM ({subquery}) GROUP BY ALL)"""
    for source, scope, subquery in (
        ("institution_enrolment", "row", _NON_BLANK_ENROLMENT),
        (
            "institution_enrolment",
            "key",
            f"SELECT ano, codigo_carrera FROM ({_NON_BLANK_ENROLMENT})",
        ),
        ("applications_history", "row", "SELECT * FROM applications_history"),
        ("preferences", "row", "SELECT * FROM preferences"),
    )
)

_OFFER_NUMERIC_COLUMNS = "pct_notas pct_ranking pct_leng pct_mate1 pct_mate2 pct_hycs pct_cien ponderado_minimo vacantes_1sem"

NUMERIC_SUMMARY = f"""
SELECT source, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min, {_QUARTILES},
       max(x) AS max, count(*) FILTER (coalesce(x, 0) = 0) AS n_missing, 100 * n_missing / count(*) AS pct_missing
FROM ({_build_unpivot_sql("applicant_profiles", _PROFILE_MEASURES, "anio = 2026")}
      UNION ALL {_build_unpivot_sql("preferences", ("orden_pref", "estado_pref", "ptje_pref"), "anio = 2026")}
      UNION ALL {_build_unpivot_sql("programme_offer", _OFFER_NUMERIC_COLUMNS.split())}
      UNION ALL {_build_unpivot_sql("institution_enrolment", ("total_matricula", "total_primer_ano"))})
GROUP BY source, column_name
"""

_POSITIVE_MEASURES = f"""
SELECT * FROM ({_build_unpivot_sql("applicant_profiles", _PROFILE_MEASURES, "anio = 2026")}) WHERE x > 0
"""

SCORE_OUTLIER_REPORT = f"""
SELECT column_name, count(*) AS n, lower_fence, upper_fence, count(*) FILTER (outlier) AS n_outliers,
       100 * n_outliers / n AS pct_outliers,
       count(*) FILTER (CASE column_name WHEN 'promedio_notas' THEN x NOT BETWEEN 1 AND 7
                        WHEN 'porc_sup_notas' THEN x > 100 ELSE x NOT BETWEEN 100 AND 1000 END) AS n_impossible
FROM ({_build_outlier_flags_sql(_POSITIVE_MEASURES, "column_name")}) GROUP BY column_name, lower_fence, upper_fence
"""

PROFILE_PARSE_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY p.id_aux, p.ptje_nem NULLS LAST, p.promedio_notas NULLS LAST)::INT AS position,
       id_aux, p.ptje_nem AS ptje_nem_raw, p.promedio_notas AS promedio_notas_raw,
       {number("p.ptje_nem")} AS ptje_nem, {number("p.promedio_notas")} AS promedio_notas
FROM applicant_profiles p WHERE anio = 2026 QUALIFY position <= 5
"""


def _build_rescue_counts_sql(test: str) -> str:
    return f"""
    SELECT '{test}' AS test, count(*) AS n_in, count(reg_actual) AS n_regular,
           count(inv_actual) FILTER (reg_actual IS NULL) AS n_winter,
           count(reg_anterior) FILTER (coalesce(reg_actual, inv_actual) IS NULL) AS n_previous,
           n_in - n_regular - n_winter - n_previous AS n_missing, n_in - (SELECT count(*) FROM kept) AS n_dropped,
           (SELECT count({test}) FROM kept) AS n_covered,
           (SELECT 100 * count({test}) / nullif(count(*), 0) FROM kept) AS pct_covered
    FROM (SELECT {listed(f"{parse_nonzero_number(f'{test}_{sitting}')} AS {sitting}" for sitting in SITTINGS)}
          FROM applicant_profiles WHERE anio = 2026)"""


RESCUE_TREATMENT_REPORT = f"WITH kept AS ({PROFILE_MASTER_BUILD}) {union_all(map(_build_rescue_counts_sql, TESTS))}"

_PLOTTED_SCORES = ("ptje_nem", "ptje_ranking", "clec", "mate1", "hcsoc", "cien")
_RAW_SCORE_COLUMNS = listed(
    f"{number(f'{name}_reg_actual' if name in TESTS else name)} AS {name}"
    for name in _PLOTTED_SCORES
)

RESCUE_HISTOGRAMS = _histogram(
    f"""SELECT variable, 'before' AS stage, x
    FROM (SELECT {_RAW_SCORE_COLUMNS} FROM applicant_profiles WHERE anio = 2026) UNPIVOT (x FOR variable IN (COLUMNS(*)))
    WHERE x > 0
    UNION ALL
    SELECT variable, 'after', x FROM ({PROFILE_MASTER_BUILD}) UNPIVOT (x FOR variable IN ({listed(_PLOTTED_SCORES)}))""",
    "variable, stage",
    50,
)

NEM_WINSORISE = f"""
WITH scores AS (SELECT id_aux, ptje_nem FROM ({PROFILE_MASTER_BUILD}) WHERE ptje_nem > 0)
SELECT id_aux, ptje_nem, least(greatest(ptje_nem, p01), p99) AS ptje_nem_capped, p01, p99
FROM scores, (SELECT quantile_cont(ptje_nem, 0.01) AS p01, quantile_cont(ptje_nem, 0.99) AS p99 FROM scores)
"""

SCORE_CORRELATION_MATRIX = f"WITH base AS ({PROFILE_MASTER_BUILD}) " + union_all(
    f"SELECT '{a}' AS variable_a, '{b}' AS variable_b, {_build_correlation_sql(a, b)}"
    for a, b in combinations(("ptje_nem", "ptje_ranking", *TESTS, "promedio_notas"), 2)
)

_FREQUENCY_VALUES = union_all(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS value FROM {from_clause}"
    for from_clause, columns in (
        (
            "applications_history",
            (
                "sit_postulante",
                "sit_postulante_bea",
                "sit_postulante_pace",
                "estado_pref_01",
            ),
        ),
        ("preferences WHERE anio = 2026", ("tipo_pref", "estado_pref")),
    )
    for name in columns
)

APPLICATION_FREQUENCIES = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value NULLS LAST)::INT AS position,
       value, n, 100 * n / sum(n) OVER (PARTITION BY column_name) AS pct
FROM (SELECT *, count(*) AS n FROM ({_FREQUENCY_VALUES}) GROUP BY ALL)
QUALIFY position <= 10 OR NOT starts_with(column_name, 'estado')
"""

_FIRST_SCORE = (
    f"coalesce({listed(map(number, ('ptje_pref', 'ptje_pref_01', 'ptje_pref01')))})"
)

SCALE_HOMOLOGATION_REPORT = f"""
SELECT anio, count(*) AS n, avg(x) AS mean_original, max(x) AS max_original,
       avg(converted) AS mean_converted, max(converted) AS max_converted
FROM (
    SELECT anio, {_FIRST_SCORE} AS x,
           CASE WHEN anio < 2023 THEN (x - 150) / 700 * 900 + 100 ELSE x END AS converted
    FROM applications_history
)
WHERE x > 0 GROUP BY anio
"""

ROUTE_SCORE_DISTRIBUTION = f"""
SELECT tipo_pref, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct, min(x) AS min, {_QUARTILES},
       max(x) AS max
FROM (SELECT tipo_pref, ptje_pref AS x FROM ({ADMISSIONS_HISTORY_MASTER})) GROUP BY tipo_pref
"""

WEIGHTED_SCORE_RECONCILIATION = f"""
SELECT anio, cod_carrera, count(*) AS n, avg(official) AS mean_official, avg(rebuilt) AS mean_rebuilt,
       avg(gap) AS mean_gap, max(gap) AS max_gap, count(*) FILTER (gap > 1) AS n_off
FROM (
    SELECT p.anio, o.codigo_carrera AS cod_carrera, {number("p.ptje_pref")} AS official,
           {WEIGHTED_SCORE} AS rebuilt, round(abs(official - rebuilt), 6) AS gap
    FROM preferences p
    JOIN ({PROFILE_CLEAN}) f ON f.id_aux = p.id_aux AND f.cohorte = p.anio
    JOIN ({PROGRAMMES}) o ON o.codigo_carrera = p.cod_carrera_pref
)
WHERE official > 0 AND rebuilt IS NOT NULL GROUP BY ALL
"""

ADMISSION_STAGE_FUNNEL = f"""
WITH counts AS (
    SELECT [count(*), count(ptje_pref), count(*) FILTER (acceso_1pref = 1)] AS ns FROM ({FIRST_CHOICE_TABLE})
)
SELECT position, stage, ns[position] AS n, 100 * n / nullif(ns[1], 0) AS pct
FROM counts, (VALUES (1, 'listed'), (2, 'scored'), (3, 'selected')) stages(position, stage)
"""

_ACCESS_CORRELATION_QUERIES = union_all(
    f"SELECT '{name}' AS variable, {_build_correlation_sql(name, 'acceso_1pref')}"
    for name in (*GRADES, "clec", "mate1", "ptje_pref")
)

ACCESS_CORRELATIONS = f"""
WITH base AS ({FIRST_CHOICE_TABLE})
SELECT *, row_number() OVER (ORDER BY r NULLS LAST, variable)::INT AS position FROM ({_ACCESS_CORRELATION_QUERIES})
"""

ACCESS_SHARE_BY_GROUP = f"""
WITH base AS (SELECT * FROM ({FIRST_CHOICE_TABLE}) WHERE acceso_1pref IS NOT NULL),
members AS (
    SELECT 'school_type' AS dimension, coalesce(label, 'Otro') AS label, acceso_1pref
    FROM base LEFT JOIN ({SCHOOL_TYPES}) USING (grupo_dependencia)
    UNION ALL
    SELECT 'region', region, acceso_1pref FROM base JOIN ({REGIONS}) USING (codigo_region) WHERE region IS NOT NULL
    UNION ALL SELECT 'route', tipo_pref, acceso_1pref FROM base
    UNION ALL SELECT 'segment', 'all', acceso_1pref FROM base
    UNION ALL SELECT 'segment', 'high_achievers', acceso_1pref FROM base WHERE ptje_nem > 700 AND clec > 700
)
SELECT dimension, label, count(*) AS n, sum(acceso_1pref)::BIGINT AS n_selected,
       100 * avg(acceso_1pref) AS pct_selected, 100 * avg(1 - acceso_1pref) AS pct_not_selected
FROM members GROUP BY ALL
"""

OUTCOME_PROFILE_COMPARISON = f"WITH base AS ({FIRST_CHOICE_TABLE}) " + union_all(
    f"""SELECT '{name}' AS variable,
           avg({name}) FILTER (acceso_1pref = 1) AS mean_selected, avg({name}) FILTER (acceso_1pref = 0) AS mean_other,
           mean_selected - mean_other AS mean_diff, median({name}) FILTER (acceso_1pref = 1) AS median_selected,
           median({name}) FILTER (acceso_1pref = 0) AS median_other, median_selected - median_other AS median_diff
    FROM base""" for name in (*_PLOTTED_SCORES, "ptje_pref")
)

SCORE_BOX_STATS = _build_box_plot_sql(
    f"""SELECT variable, grupo_dependencia, outcome, x
    FROM (SELECT * FROM ({FIRST_CHOICE_TABLE}) UNPIVOT (x FOR variable IN (ptje_nem, mate1, clec)))
    JOIN ({SCHOOL_TYPES}) USING (grupo_dependencia)
    JOIN (VALUES ('all', NULL), ('selected', 1), ('not_selected', 0)) outcomes(outcome, wanted)
      ON wanted IS NULL OR wanted = acceso_1pref""",
    "variable, grupo_dependencia, outcome",
)

SCORE_PYRAMID = f"""
SELECT edge::INT AS band_start, count(*) FILTER (acceso_1pref = 1) AS n_selected,
       count(*) FILTER (acceso_1pref = 0) AS n_not_selected
FROM range(400, 1025, 25) bands(edge)
LEFT JOIN ({FIRST_CHOICE_TABLE}) ON ptje_pref > edge AND ptje_pref <= edge + 25
GROUP BY edge
"""

NEM_SCORE_DENSITY_GRID = f"""
WITH points AS (SELECT ptje_nem AS x, ptje_pref AS y, acceso_1pref FROM ({FIRST_CHOICE_TABLE}) WHERE x + y IS NOT NULL),
spans AS (SELECT min(x) AS x0, max(x) - min(x) AS dx, min(y) AS y0, max(y) - min(y) AS dy FROM points),
placed AS (
    SELECT *, CASE WHEN dx = 0 THEN 0 ELSE least(floor(45 * (x - x0) / dx), 44) END::INT AS x_bin,
           CASE WHEN dy = 0 THEN 0 ELSE least(floor(45 * (y - y0) / dy), 44) END::INT AS y_bin
    FROM points, spans
)
SELECT x_bin, y_bin, x0 + x_bin * dx / 45 AS x_start, y0 + y_bin * dy / 45 AS y_start, count(*) AS n,
       count(*) FILTER (acceso_1pref = 1) AS n_selected
FROM placed GROUP BY ALL
"""

INSTITUTION_CLEAN_REPORT = f"""
SELECT n_in, n_in - n_filled AS n_blank, dropped.* EXCLUDE (n_filled), kept.*
FROM (SELECT count(*) AS n_in FROM institution_enrolment),
     (SELECT count(*) AS n_filled, count(*) FILTER (x IS NULL) AS n_no_total, count(*) FILTER (x = 0) AS n_zero,
             count(*) FILTER (x < 0) AS n_negative
      FROM (SELECT {number("total_matricula")} AS x FROM ({_NON_BLANK_ENROLMENT}))) dropped,
     (SELECT count(*) AS n_kept, count(*) FILTER (total_primer_ano > total_matricula) AS n_inconsistent,
             count(DISTINCT anio) AS n_years, count(DISTINCT nombre_institucion) AS n_institutions,
             count(DISTINCT nombre_carrera) AS n_careers, count(DISTINCT nombre_comuna) AS n_communes,
             count(DISTINCT nombre_region) AS n_regions
      FROM ({INSTITUTION_ENROLMENT_CLEAN})) kept
"""

_GENDER_AGGREGATES = """sum(total_matricula) AS total, coalesce(sum(total_mujeres), 0) AS mujeres,
       coalesce(sum(total_hombres), 0) AS hombres"""

ENROLMENT_YEARLY_TREND = f"""
SELECT scope, anio, CASE scope WHEN 'all' THEN '' ELSE clasificacion_institucion END AS clasificacion,
       count(*) AS n_rows, {_GENDER_AGGREGATES}, coalesce(sum(total_primer_ano), 0) AS primer_ano,
       100 * mujeres / total AS pct_mujeres, 100 * hombres / total AS pct_hombres
FROM ({INSTITUTION_ENROLMENT_CLEAN}), (VALUES ('all'), ('class')) scopes(scope)
WHERE anio IS NOT NULL GROUP BY 1, 2, 3
"""

ENROLMENT_BY_DIMENSION = f"""
SELECT *, 100 * n_rows / sum(n_rows) OVER w AS pct_rows, 100 * total / sum(total) OVER w AS pct_total,
       avg(total) OVER w AS mean_group_total
FROM (
    SELECT dimension, value, count(*) AS n_rows, sum(total_matricula) AS total
    FROM ({INSTITUTION_ENROLMENT_CLEAN}) UNPIVOT INCLUDE NULLS (value FOR dimension IN
        (nombre_region, clasificacion_institucion, acreditacion_institucional, modalidad, jornada))
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY dimension)
"""

ENROLMENT_TOP_PLACES = union_all(
    f"""SELECT '{dimension}' AS ranking, row_number() OVER (ORDER BY total DESC, name)::INT AS position, name, total
    FROM (SELECT nombre_{dimension} AS name, sum(total_matricula) AS total
          FROM ({INSTITUTION_ENROLMENT_CLEAN}) WHERE name IS NOT NULL GROUP BY name)
    QUALIFY position <= {top_n}"""
    for dimension, top_n in (("comuna", 10), ("institucion", 15))
)

ENROLMENT_GENDER_GAP_BY_AREA = f"""
SELECT area_conocimiento, {_GENDER_AGGREGATES}, 100 * mujeres / total AS pct_mujeres, pct_mujeres - 50 AS gap_pp,
       mujeres >= total / 2 AS women_majority
FROM ({INSTITUTION_ENROLMENT_CLEAN}) GROUP BY area_conocimiento
"""

PROGRAMME_MARGIN_OUTCOMES = f"""
SELECT cohorte, cod_carrera_pref, corte_anterior, cupos_anterior, count(*) AS n,
       count(*) FILTER (margen_corte >= 0) AS n_above, count(*) FILTER (margen_corte < 0) AS n_below,
       avg(acceso_1pref) FILTER (margen_corte >= 0) AS rate_above,
       avg(acceso_1pref) FILTER (margen_corte < 0) AS rate_below
FROM ({ACCESS_COHORT_BUILD}) WHERE cod_carrera_pref IS NOT NULL GROUP BY ALL
"""

_MARGINS = f"""
SELECT cohorte, margen_corte, round(margen_corte, 6) AS score, acceso_1pref AS hit
FROM ({ACCESS_COHORT_BUILD}) WHERE margen_corte IS NOT NULL
"""

MARGIN_RANKING_QUALITY = f"""
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(hit) OVER (PARTITION BY cohorte ORDER BY score DESC) AS share_above
    FROM ({_MARGINS}) WINDOW rising AS (PARTITION BY cohorte ORDER BY score)
)
SELECT cohorte, count(*) AS n, sum(hit)::BIGINT AS n_positive,
       (avg(mid_rank) FILTER (hit = 1) - (n_positive + 1) / 2) / nullif(n - n_positive, 0) AS auc_roc,
       CASE WHEN n_positive < n THEN avg(share_above) FILTER (hit = 1) END AS average_precision
FROM ranked GROUP BY cohorte
"""

MARGIN_ROC_CURVE = f"""
SELECT row_number() OVER w AS point, score AS threshold, (sum(hits) OVER w)::BIGINT AS tp,
       (sum(misses) OVER w)::BIGINT AS fp, tp / nullif(sum(hits) OVER (), 0) AS tpr,
       fp / nullif(sum(misses) OVER (), 0) AS fpr, tp / (tp + fp) AS "precision"
FROM (SELECT score, sum(hit) AS hits, sum(1 - hit) AS misses FROM ({_MARGINS}) WHERE cohorte = 2026 GROUP BY score)
WINDOW w AS (ORDER BY score DESC)
"""

MARGIN_RULE_REPORT = f"""
SELECT cohorte, label, count(*) FILTER (said AND is_so) AS tp, count(*) FILTER (said AND NOT is_so) AS fp,
       count(*) FILTER (is_so AND NOT said) AS fn, count(*) FILTER (NOT said AND NOT is_so) AS tn, tp + fn AS support,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (tp + tn) / count(*) AS accuracy
FROM (SELECT cohorte, label, (margen_corte >= 0)::INT = label AS said, hit = label AS is_so
      FROM ({_MARGINS}), (VALUES (0), (1)) classes(label))
GROUP BY cohorte, label
"""

_APPLICANTS = f"""
SELECT *, (clec + mate1) / 2 AS level FROM ({ACCESS_COHORT_BUILD}) JOIN ({SCHOOL_TYPES}) USING (grupo_dependencia)
"""

SCORE_GAP_BY_SCHOOL_TYPE = f"""
SELECT grupo_dependencia, label, count(*) AS n, avg(level) AS mean_level,
       mean_level - 1.96 * stddev_samp(level) / sqrt(n) AS ci_low,
       mean_level + 1.96 * stddev_samp(level) / sqrt(n) AS ci_high,
       mean_level - max(CASE grupo_dependencia WHEN '3' THEN avg(level) END) OVER () AS gap
FROM ({_APPLICANTS}) WHERE level IS NOT NULL GROUP BY grupo_dependencia, label
"""

ACCESS_RATE_BY_SCHOOL_TYPE = f"""
SELECT * EXCLUDE (z),
       (rate + z * z / (2 * n) - z * sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS ci_low,
       (rate + z * z / (2 * n) + z * sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS ci_high
FROM (
    SELECT grupo_dependencia, label, count(*) AS n, sum(acceso_1pref)::BIGINT AS n_selected, avg(acceso_1pref) AS rate,
           1.959963984540054::DOUBLE AS z
    FROM ({_APPLICANTS}) GROUP BY grupo_dependencia, label
)
"""

SCHOOL_TYPE_LEVEL_BOX_STATS = _build_box_plot_sql(
    f"SELECT *, level AS x FROM ({_APPLICANTS})", "grupo_dependencia, label"
)

_RAW_MEASURES = f"SELECT column_name AS variable, x FROM ({_POSITIVE_MEASURES})"

PROFILE_SCORE_HISTOGRAMS = _histogram(_RAW_MEASURES, "variable", 60)

PROFILE_SCORE_BOX_STATS = _build_box_plot_sql(_RAW_MEASURES, "variable")

ROUTE_SCORE_BOX_STATS = _build_box_plot_sql(
    f"SELECT tipo_pref, ptje_pref AS x FROM ({ADMISSIONS_HISTORY_MASTER}) WHERE tipo_pref IS NOT NULL",
    "tipo_pref",
)

OUTCOME_SCORE_HISTOGRAMS = _histogram(
    f"""SELECT variable, acceso_1pref, x
    FROM ({FIRST_CHOICE_TABLE}) UNPIVOT (x FOR variable IN (ptje_pref, ptje_ranking)) WHERE acceso_1pref IS NOT NULL""",
    "variable, acceso_1pref",
    60,
)

_HISTORICAL_METRICS = f"""
SELECT 'total_matricula' AS variable, {number("total_matricula")} AS x FROM institution_enrolment WHERE x > 0
UNION ALL SELECT 'first_score', if(anio < 2023, (score - 150) / 700 * 900 + 100, score) AS x
FROM (SELECT anio, {_FIRST_SCORE} AS score FROM applications_history WHERE anio <> 2024 OR orden_pref = 1)
WHERE score > 0 AND x > 0
"""

HISTORY_HISTOGRAMS = _histogram(_HISTORICAL_METRICS, "variable", 60)

HISTORY_OUTLIER_REPORT = f"""
SELECT *, 100 * n_outliers / n AS pct_outliers FROM ({_build_box_plot_sql(_HISTORICAL_METRICS, "variable")})
"""
