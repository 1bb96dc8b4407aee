"""DuckDB SQL reference queries over the raw tables. Tests compare each data job's output with its query."""

from collections.abc import Iterable

TESTS = ("clec", "mate1", "mate2", "hcsoc", "cien")
GRADES = ("promedio_notas", "porc_sup_notas", "ptje_nem", "ptje_ranking")
BACKGROUND_COLUMNS = (
    "grupo_dependencia",
    "rama_educacional",
    "codigo_region",
    "codigo_comuna",
)
SITTINGS = ("reg_actual", "inv_actual", "reg_anterior")


def listed(parts: Iterable[str]) -> str:
    return ", ".join(parts)


def union_all(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def number(text: str) -> str:
    is_numeric = f"regexp_full_match({text}, ' *[+-]?[0-9]+([.,][0-9]+)? *')"
    return f"(CASE WHEN {is_numeric} THEN replace(trim({text}), ',', '.')::DOUBLE END)"


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def normalize_text(text: str) -> str:
    """Return SQL that normalises text to trimmed, uppercase ASCII.

    Handles Latin-1 accents and compatibility characters; the full Unicode range is tested separately.
    """
    unaccented = f"strip_accents(translate({text}, 'ªº¹²³' || chr(160), 'ao123 '))"
    return strip_whitespace(
        rf"upper(regexp_replace({unaccented}, '[^\x00-\x7F]', '', 'g'))"
    )


def title_case(text: str) -> str:
    tokens = rf"regexp_extract_all({text}, '\pL+|\PL+')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def parse_nonzero_number(text: str) -> str:
    return number(f"nullif({text}, '0')")


def _parse_number_in_range(text: str, low: int = 100, high: int = 1000) -> str:
    return f"CASE WHEN {number(text)} BETWEEN {low} AND {high} THEN {number(text)} END"


def lookup_area_rule(name: str, column: str = "area") -> str:
    return f"(SELECT first(r.{column} ORDER BY r.prioridad, r.area) FROM area_rules r WHERE contains({name}, palabra))"


_FLAGS = listed(f"({test} IS NOT NULL)::INT AS tiene_{test}" for test in TESTS[2:])
_YEAR = "nullif(regexp_extract(ano, '[0-9]{4}'), '')::INT"

PROGRAMMES = """
SELECT * FROM programme_offer WHERE codigo_carrera IS NOT NULL
QUALIFY fila = min(fila) OVER (PARTITION BY codigo_carrera)
"""

PROFILE_CLEAN = f"""
SELECT *, {_FLAGS}
FROM (
    SELECT CASE WHEN id_aux NOT IN ('NA', '', ' ', '0') THEN id_aux END AS id_aux,
           anio AS cohorte,
           {listed(f"CASE WHEN {column} NOT IN ('NA', '', ' ', '0') THEN {column} END AS {column}" for column in BACKGROUND_COLUMNS)},
           {_parse_number_in_range("promedio_notas", 1, 7)} AS promedio_notas,
           {parse_nonzero_number("porc_sup_notas")} AS porc_sup_notas,
           {_parse_number_in_range("ptje_nem")} AS ptje_nem,
           {_parse_number_in_range("ptje_ranking")} AS ptje_ranking,
           {listed(f"coalesce({listed(_parse_number_in_range(f'{test}_{sitting}') for sitting in SITTINGS)}) AS {test}" for test in TESTS)}
    FROM applicant_profiles
)
"""

PROFILE_MASTER_BUILD = f"""
SELECT * EXCLUDE (sittings), {_FLAGS}, sittings AS rindio_proceso_actual
FROM (
    SELECT id_aux, grupo_dependencia, rama_educacional, codigo_region,
           {listed(f"{number(grade)} AS {grade}" for grade in GRADES)},
           {listed(f"coalesce({listed(parse_nonzero_number(f'{test}_{sitting}') for sitting in SITTINGS)}) AS {test}" for test in TESTS)},
           {number("rindio_proceso_actual")} AS sittings
    FROM applicant_profiles WHERE anio = 2026
)
WHERE clec IS NOT NULL AND mate1 IS NOT NULL
"""

PROGRAMME_CUTOFFS = f"""
SELECT anio, cod_carrera_pref AS cod_carrera, min({number("ptje_pref")}) AS corte, count(*) AS cupos
FROM preferences
WHERE estado_pref = 24 AND tipo_pref = 'REGULAR' AND cod_carrera_pref IS NOT NULL
GROUP BY ALL
"""

CUTOFF_HISTORY_TREND = f"""
WITH rounded AS (
    SELECT cod_carrera, anio, round(corte::VARCHAR::DECIMAL(30, 12), 1) AS corte
    FROM ({PROGRAMME_CUTOFFS}) WHERE anio BETWEEN 2024 AND 2026 AND corte IS NOT NULL
)
SELECT cod_carrera,
       {listed(f"(max(corte) FILTER (anio = {year}))::DOUBLE AS corte_{year}" for year in (2024, 2025, 2026))},
       count(*)::INT AS n_years,
       CASE WHEN n_years > 1 THEN (arg_max(corte, anio) - arg_min(corte, anio))::DOUBLE END AS delta,
       CASE WHEN delta > 3 THEN 'harder' WHEN delta < -3 THEN 'easier' WHEN n_years > 1 THEN 'stable' END AS trend
FROM rounded GROUP BY cod_carrera
"""

ACCESS_COHORT_BUILD = f"""
SELECT p.id_aux, f.cohorte, p.cod_carrera_pref, {number("p.ptje_pref")} AS ptje_pref,
       (p.estado_pref = 24)::INT AS acceso_1pref, f.* EXCLUDE (id_aux, cohorte),
       c.corte AS corte_anterior, c.cupos AS cupos_anterior, (c.corte IS NULL)::INT AS es_carrera_nueva,
       {number("p.ptje_pref")} - c.corte AS margen_corte
FROM preferences p
JOIN ({PROFILE_CLEAN}) f ON f.id_aux = p.id_aux AND f.cohorte = p.anio
LEFT JOIN ({PROGRAMME_CUTOFFS}) c ON c.cod_carrera = p.cod_carrera_pref AND c.anio = p.anio - 1
WHERE p.anio IN (2025, 2026) AND p.orden_pref = 1 AND p.tipo_pref = 'REGULAR' AND p.estado_pref IN (24, 25)
"""

FIRST_CHOICE_TABLE = f"""
SELECT p.id_aux, p.cod_carrera_pref, p.tipo_pref, m.* EXCLUDE (id_aux, rindio_proceso_actual),
       (m.rindio_proceso_actual = 0)::INT AS es_reintento, {number("p.ptje_pref")} AS ptje_pref,
       {number("p.ptje_pref")} - o.ponderado_minimo AS margen_puntaje, o.vacantes_1sem,
       (p.estado_pref = 24)::INT AS acceso_1pref
FROM preferences p
JOIN ({PROFILE_MASTER_BUILD}) m ON m.id_aux = p.id_aux
LEFT JOIN ({PROGRAMMES}) o ON o.codigo_carrera = p.cod_carrera_pref
WHERE p.anio = 2026 AND p.orden_pref = 1
"""


def _wide_slot_query(slot: int) -> str:
    score = (
        f"coalesce({number(f'ptje_pref_{slot:02d}')}, {number(f'ptje_pref{slot:02d}')})"
    )
    return f"""
    SELECT id_aux, anio, {slot}, cod_carrera_pref_{slot:02d}, estado_pref_{slot:02d}, {score}, NULL::VARCHAR
    FROM applications_history WHERE anio BETWEEN 2018 AND 2023"""


def _long_year_query(table: str, year: int) -> str:
    return f"""
    SELECT id_aux, anio, orden_pref, cod_carrera_pref, estado_pref, {number("ptje_pref")} AS score, tipo_pref
    FROM {table} WHERE anio = {year}"""


ADMISSIONS_HISTORY_MASTER = f"""
SELECT id_aux, anio, orden_pref, cod_carrera_pref, estado_pref,
       CASE WHEN anio < 2023 THEN (score - 150) / 700 * 900 + 100 ELSE score END AS ptje_pref, tipo_pref
FROM ({union_all([_long_year_query("preferences", 2026), _long_year_query("applications_history", 2024)])}
      UNION ALL {union_all(map(_wide_slot_query, range(1, 11)))})
WHERE cod_carrera_pref IS NOT NULL AND ptje_pref > 0
"""

APPLICATIONS_HISTORY_EXPORT = f"""
WITH cells AS (
    SELECT column_name, {number("cell")} AS score
    FROM (SELECT COLUMNS('ptje_') FROM applications_history)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS n_rows, count(*) - count(score) AS n_filled,
       count(*) FILTER (coalesce(score, 0) = 0) AS n_zero, coalesce(sum(score), 0) AS total
FROM cells GROUP BY ALL
"""

ENROLMENT_MASTER_BUILD = f"""
SELECT id_aux, 2025 AS anio, codigo AS cod_carrera, preferencia AS preferencia_matricula,
       {number("ptje_pond")} AS ptje_matricula, via::VARCHAR AS via_matricula
FROM enrolments
UNION ALL
SELECT id_aux, anio, cod_carrera_pref, orden_pref, {number("ptje_pref")}, tipo_pref
FROM preferences JOIN applicant_profiles USING (id_aux, anio)
WHERE anio = 2026 AND estado_pref = 24
"""

PROGRAMME_ENROLMENT_FUNNEL = f"""
WITH applied AS (
    SELECT cohorte AS anio, cod_carrera_pref AS cod_carrera, id_aux, max(acceso_1pref) AS selected
    FROM ({ACCESS_COHORT_BUILD}) GROUP BY ALL
), enrolled AS (SELECT DISTINCT anio, cod_carrera, id_aux, 1 AS present FROM ({ENROLMENT_MASTER_BUILD}))
SELECT anio, cod_carrera, count(selected) AS n_postula, count(*) FILTER (selected = 1) AS n_sel,
       count(present) FILTER (selected = 1) AS n_sel_matric, count(present) AS n_matric_total,
       n_sel_matric / nullif(n_sel, 0) AS tasa, n_sel BETWEEN 1 AND 19 AS few_cases
FROM applied FULL JOIN enrolled USING (anio, cod_carrera, id_aux)
WHERE cod_carrera IS NOT NULL
GROUP BY anio, cod_carrera
"""

INSTITUTION_MASTERS_BUILD = union_all(
    f"SELECT '{table}' AS source, {_YEAR} AS anio, count(*) AS n_rows FROM {table} GROUP BY ALL"
    for table in ("institution_enrolment", "graduates")
)

_DESCRIPTION_COLUMNS = """clasificacion_institucion nombre_institucion acreditacion_institucional nombre_region
    nombre_provincia nombre_comuna nombre_carrera area_conocimiento nivel_global modalidad jornada""".split()
_METRIC_COLUMNS = """total_matricula total_mujeres total_hombres total_no_binarios total_primer_ano promedio_edad_carrera
    promedio_edad_mujer promedio_edad_hombre promedio_edad_no_binario""".split()

INSTITUTION_ENROLMENT_CLEAN = f"""
SELECT *,
       CASE WHEN total_primer_ano > total_matricula THEN 1 ELSE total_primer_ano / total_matricula END
           AS ratio_primer_ano,
       CASE WHEN total_mujeres > total_matricula THEN 1 WHEN total_mujeres < 0 THEN 0
            ELSE total_mujeres / total_matricula END AS ratio_mujeres
FROM (
    SELECT {_YEAR} AS anio, codigo_carrera,
           {listed(f"upper({strip_whitespace(name)}) AS {name}" for name in _DESCRIPTION_COLUMNS)},
           {listed(f"{number(name)} AS {name}" for name in _METRIC_COLUMNS)},
           {number("replace(pct_cobertura_tes, '%', '')")} AS pct_cobertura_tes
    FROM institution_enrolment
)
WHERE total_matricula > 0
"""

CODEBOOK_LABELS = rf"""
WITH texts AS (SELECT fila, {strip_whitespace("concat_ws(' ', celda_1, celda_2, celda_3)")} AS text FROM codebook_lines),
marked AS (
    SELECT fila, regexp_extract(text, '^([0-9]+|[HT][0-9])[.)]\s*([^\r\n]+)', ['code', 'label']) AS item,
           CASE WHEN contains(text, 'GRUPO_DEPENDENCIA') THEN 'dependencia'
                WHEN contains(text, 'RAMA_EDUCACIONAL') THEN 'rama'
                WHEN item['code'] = '' AND length(text) > 40 THEN 'closed' END AS mark
    FROM texts
), placed AS (SELECT *, last_value(mark IGNORE NULLS) OVER (ORDER BY fila) AS section FROM marked)
SELECT section, item.code AS code, {strip_whitespace("arg_max(item.label, fila)")} AS label
FROM placed WHERE mark IS NULL AND item.code <> '' AND section <> 'closed'
GROUP BY section, item.code
"""

TERRITORY_LABELS = f"""
WITH coded AS (
    SELECT *, trunc({number("cod_reg")})::BIGINT::VARCHAR AS region,
           trunc({number("cod_comuna")})::BIGINT::VARCHAR AS comuna
    FROM territory_codes
), latest AS (
    SELECT 'region' AS level, region AS code, last(region_nombre ORDER BY fila) AS name, NULL::VARCHAR AS region_code
    FROM coded GROUP BY region
    UNION ALL
    SELECT 'comuna', comuna, last(com_nombre ORDER BY fila), last(region ORDER BY fila) FILTER (region IS NOT NULL)
    FROM coded GROUP BY comuna
)
SELECT level, code, {title_case(strip_whitespace("name"))} AS label, region_code FROM latest WHERE code IS NOT NULL
"""

SCHOOL_TYPES = f"SELECT code AS grupo_dependencia, label FROM ({CODEBOOK_LABELS}) WHERE section = 'dependencia'"
REGIONS = f"SELECT code AS codigo_region, label AS region FROM ({TERRITORY_LABELS}) WHERE level = 'region'"

EQUIVALENCE_CURVES = f"""
WITH complete AS (SELECT * FROM ({ACCESS_COHORT_BUILD}) WHERE {" + ".join(GRADES)} IS NOT NULL),
pairs AS (
    SELECT 'notas_a_nem' AS curve, promedio_notas AS x, ptje_nem AS y FROM complete
    UNION ALL SELECT 'psup_a_rank', porc_sup_notas, ptje_ranking FROM complete
), sorted AS (SELECT curve, list(x ORDER BY x) AS xs, count(*) - 1 AS top FROM pairs GROUP BY curve),
cuts AS (
    SELECT curve, xs[1] AS lowest, xs[k * top // 40 + 1] AS below, xs[(k * top + 39) // 40 + 1] AS above,
           below + (above - below) * (k * top % 40) / 40 AS edge
    FROM sorted, range(41) steps(k)
), bins AS (
    SELECT curve, median(x) AS x, median(y) AS y, count(*) AS n_rows
    FROM (SELECT *, (SELECT min(edge) FROM cuts c WHERE c.curve = p.curve AND edge >= p.x AND edge > lowest) AS edge
          FROM pairs p)
    GROUP BY curve, edge
)
SELECT curve, row_number() OVER (PARTITION BY curve ORDER BY x)::INT AS point, x, y, n_rows FROM bins
"""

TERRITORY_ACCESS_RATES = f"""
SELECT level, code, count(*) AS n, sum(acceso_1pref)::BIGINT AS n_selected, avg(acceso_1pref) AS tasa
FROM (SELECT acceso_1pref, codigo_region AS region, codigo_comuna AS comuna FROM ({ACCESS_COHORT_BUILD}))
UNPIVOT (code FOR level IN (region, comuna))
GROUP BY ALL
"""

COMMUNE_CENTROIDS = """
WITH valid AS (SELECT fila, CASE WHEN json_valid(feature) THEN feature END AS feature FROM commune_shapes),
vertices AS (
    SELECT fila, json_extract_string(feature, '$.properties.cod_comuna') AS cod_comuna,
           unnest(CASE json_extract_string(feature, '$.geometry.type')
                  WHEN 'Polygon' THEN json_extract(feature, '$.geometry.coordinates[*][*]')
                  ELSE json_extract(feature, '$.geometry.coordinates[*][*][*]') END)::DOUBLE[] AS vertex
    FROM valid
)
SELECT cod_comuna, avg(vertex[1]) AS lon, avg(vertex[2]) AS lat, count(*) AS n_vertices
FROM vertices WHERE cod_comuna IS NOT NULL
GROUP BY cod_comuna, fila
QUALIFY fila = max(fila) OVER (PARTITION BY cod_comuna)
"""

CAREER_AREA_CLASSIFY = f"""
WITH mentions AS (
    SELECT {normalize_text("nombre_carrera")} AS name, true AS offered FROM programme_offer
    UNION ALL SELECT {normalize_text("area_carrera_generica")}, false FROM graduates
), names AS (
    SELECT name, count(*) FILTER (offered) AS n_offer, count(*) FILTER (NOT offered) AS n_graduates
    FROM mentions WHERE name IS NOT NULL GROUP BY name
)
SELECT name, {lookup_area_rule("name")} AS area, {lookup_area_rule("name", "prioridad")} AS prioridad, n_offer, n_graduates FROM names
"""

CATALOGUE_ENRICH = f"""
WITH named AS (
    SELECT fila, codigo_carrera, coalesce(nombre_carrera, '¿?') AS career, {normalize_text("career")} AS carrera_u,
           {normalize_text("coalesce(nombre_universidad, '¿?')")} AS univ_u, coalesce(region, '') AS reg_nom
    FROM programme_offer LEFT JOIN ({REGIONS}) ON codigo_region = region_casa_matriz::VARCHAR
    WHERE codigo_carrera IS NOT NULL
)
SELECT fila, codigo_carrera, carrera_u, univ_u, {lookup_area_rule("carrera_u")} AS area, reg_nom,
       univ_u || ' · ' || upper(reg_nom) || '  (cód ' || codigo_carrera || ')' AS univ_display,
       {title_case("career")} || ' — ' || {title_case("univ_u")} || ' · ' || reg_nom || ' (cód ' || codigo_carrera || ')'
           AS comp_label
FROM named
"""

_AGE_BRACKETS = (
    "edad_15_19",
    "edad_20_24",
    "edad_25_29",
    "edad_30_34",
    "edad_35_39",
    "edad_40_mas",
)

GRADUATE_STATISTICS = f"""
WITH counted AS (
    SELECT *, {normalize_text("area_carrera_generica")} AS career, {normalize_text("nombre_institucion")} AS school,
           {number("total_titulaciones")} AS total
    FROM graduates WHERE total > 0
), grains AS (
    SELECT 'carrera' AS grain, career AS name, '' AS institucion, 30 AS needed, * FROM counted
    UNION ALL SELECT 'area', {lookup_area_rule("career")}, '', 100, * FROM counted
    UNION ALL SELECT 'carrera_inst', career, school, 5, * FROM counted
), summed AS (
    SELECT grain, name, institucion, trunc(sum(total))::BIGINT AS n,
           100 * coalesce(sum({number("titulaciones_mujeres")}), 0) / sum(total) AS pct_muj,
           100 * coalesce(sum({number("titulaciones_hombres")}), 0) / sum(total) AS pct_hom,
           nullif(sum({number("promedio_edad")} * total), 0) / sum(total) AS edad_prom,
           [{listed(f"coalesce(sum({number(bracket)}), 0)" for bracket in _AGE_BRACKETS)}] AS ages
    FROM grains WHERE name IS NOT NULL AND institucion IS NOT NULL
    GROUP BY grain, name, institucion, needed HAVING sum(total) >= needed
), halved AS (
    SELECT *, list_sum(ages) / 2 AS half,
           list_filter(range(1, 7), lambda k: ages[k] > 0 AND 2 * list_sum(ages[:k]) >= list_sum(ages))[1] AS hit
    FROM summed
)
SELECT * EXCLUDE (ages, half, hit),
       CASE WHEN half > 0 THEN 15 + 5 * hit - 5 * (list_sum(ages[:hit]) - half) / ages[hit] END AS edad_mediana
FROM halved
"""

_ARTEFACT_QUERIES = {
    "preference_master_build": "SELECT * FROM preferences WHERE anio BETWEEN 2024 AND 2026",
    "access_cohort_build": ACCESS_COHORT_BUILD,
    "programme_cutoffs": f"SELECT * FROM ({PROGRAMME_CUTOFFS}) WHERE anio = 2025",
    "cutoff_history_trend": CUTOFF_HISTORY_TREND,
    "catalogue_build": "SELECT * FROM programme_offer WHERE codigo_carrera IS NOT NULL",
    "codebook_labels": CODEBOOK_LABELS,
    "territory_labels": TERRITORY_LABELS,
    "equivalence_curves": EQUIVALENCE_CURVES,
}

ACCESS_DATASET_BUILD = union_all(
    f"SELECT '{artefact}' AS artefact, count(*) AS n_entries FROM ({query})"
    for artefact, query in _ARTEFACT_QUERIES.items()
)

_AUDIT_COLUMNS = "anio, cod_carrera_pref, nullif(id_aux, '') AS id, orden_pref, estado_pref, nullif(tipo_pref, '') AS route"

MASTER_TRACE_AUDIT = f"""
WITH delivered AS (SELECT {_AUDIT_COLUMNS}, {number("ptje_pref")} AS score FROM preferences),
raw AS (SELECT unnest(['preference_master_build', 'admissions_history_master']) AS master, * FROM delivered),
kept AS (
    SELECT 'preference_master_build' AS master, * FROM delivered
    UNION ALL SELECT 'admissions_history_master', {_AUDIT_COLUMNS}, ptje_pref FROM ({ADMISSIONS_HISTORY_MASTER})
),
sides AS (
    SELECT 'raw' AS side, * FROM raw
    UNION ALL SELECT 'master', * FROM kept
    UNION ALL SELECT 'lost', * FROM (FROM raw EXCEPT ALL FROM kept)
    UNION ALL SELECT 'added', * FROM (FROM kept EXCEPT ALL FROM raw)
)
SELECT master, anio, cod_carrera_pref,
       {listed(f"count(*) FILTER (side = '{side}') AS n_{side}" for side in ("raw", "master", "lost", "added"))},
       {listed(f"count(*) FILTER (admitted AND side = '{side}') AS cupos_{side}" for side in ("raw", "master"))},
       {listed(f"min(score) FILTER (admitted AND side = '{side}') AS corte_{side}" for side in ("raw", "master"))},
       cupos_raw = cupos_master AND corte_raw IS NOT DISTINCT FROM corte_master AS figures_agree
FROM (SELECT *, estado_pref = 24 AND route = 'REGULAR' AND cod_carrera_pref IS NOT NULL AS admitted FROM sides)
WHERE anio BETWEEN 2024 AND 2026
GROUP BY master, anio, cod_carrera_pref
"""
