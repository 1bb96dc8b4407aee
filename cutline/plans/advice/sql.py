"""DuckDB reference queries for the advice jobs that use no model. Tests compare each job's output with its query."""

from cutline.plans.analysis.sql import ACADEMIC_WEIGHT, WEIGHTED_SCORE
from cutline.plans.data.sql import (
    ACCESS_COHORT_BUILD,
    CATALOGUE_ENRICH,
    COMMUNE_CENTROIDS,
    EQUIVALENCE_CURVES,
    GRADES,
    GRADUATE_STATISTICS,
    PROGRAMME_CUTOFFS,
    PROGRAMME_ENROLMENT_FUNNEL,
    PROGRAMMES,
    REGIONS,
    TERRITORY_ACCESS_RATES,
    TERRITORY_LABELS,
    TESTS,
    listed,
)


def _build_interpolation_sql(
    name: str, input_col: str, curve: str, source: str, target: str
) -> str:
    """Build SQL that fills a null ``name`` column by linear interpolation of ``curve`` at ``input_col``.

    ``source`` and ``target`` name the curve's input and output axes.
    """
    point = f"{{'a': {source}, 'b': {target}}}"
    return f"""coalesce(r.{name}, (
    SELECT coalesce(low.b + (r.{input_col} - low.a) * (high.b - low.b) / (high.a - low.a), low.b, high.b)
    FROM (SELECT max({point}) FILTER ({source} <= r.{input_col}) AS low, min({point}) FILTER ({source} > r.{input_col}) AS high
          FROM curves WHERE curve = '{curve}'))) AS {name}"""


REQUEST_EQUIVALENTS_FILL = f"""
WITH curves AS ({EQUIVALENCE_CURVES}),
completed AS (
    SELECT request_id,
           {_build_interpolation_sql("promedio_notas", "ptje_nem", "notas_a_nem", "y", "x")},
           {_build_interpolation_sql("porc_sup_notas", "ptje_ranking", "psup_a_rank", "y", "x")},
           {_build_interpolation_sql("ptje_nem", "promedio_notas", "notas_a_nem", "x", "y")},
           {_build_interpolation_sql("ptje_ranking", "porc_sup_notas", "psup_a_rank", "x", "y")},
           list_count([{listed(f"r.{grade}" for grade in GRADES)}]) AS n_given
    FROM (SELECT DISTINCT * FROM advice_requests) r
)
SELECT * EXCLUDE (n_given), (list_count([{listed(GRADES)}]) - n_given)::INT AS n_filled FROM completed
"""

_REQUESTS = f"""
SELECT g.*, cod_carrera, codigo_region, solo_region, ptje_pref_override,
       {listed(f"CASE WHEN {test} >= 100 THEN {test} END AS {test}" for test in TESTS)}
FROM (SELECT DISTINCT * FROM advice_requests) JOIN ({REQUEST_EQUIVALENTS_FILL}) g USING (request_id)
"""

_PROGRAMMES_WITH_CUTOFFS = f"""
SELECT o.*, corte, cupos
FROM ({PROGRAMMES}) o LEFT JOIN ({PROGRAMME_CUTOFFS}) ON cod_carrera = codigo_carrera AND anio = 2025
"""

REQUEST_WEIGHTED_SCORE = f"""
SELECT request_id, cod_carrera, coalesce(ptje_pref_override, {WEIGHTED_SCORE}) AS ponderado,
       ptje_pref_override IS NULL AND {ACADEMIC_WEIGHT} <> 0 AND {ACADEMIC_WEIGHT} < 99 AS prueba_especial,
       corte, cupos, ponderado - corte AS margen, corte IS NULL AS carrera_nueva
FROM ({_REQUESTS}) JOIN ({_PROGRAMMES_WITH_CUTOFFS}) ON codigo_carrera = cod_carrera
"""

REACHABLE_PROGRAMMES = f"""
WITH offer AS (SELECT t.*, carrera_u, area FROM ({_PROGRAMMES_WITH_CUTOFFS}) t JOIN ({CATALOGUE_ENRICH}) USING (fila)),
related AS (
    SELECT own.codigo_carrera AS chosen, other.*,
           CASE WHEN other.carrera_u = own.carrera_u THEN 'same_career' ELSE 'same_area' END AS list_name
    FROM offer own JOIN offer other ON other.carrera_u = own.carrera_u OR other.area = own.area
), scored AS (
    SELECT request_id, list_name, codigo_carrera, coalesce(ptje_pref_override, {WEIGHTED_SCORE}) AS ponderado, corte,
           ponderado - corte AS margen, round(margen, 6) AS compared
    FROM ({_REQUESTS}) JOIN related ON chosen = cod_carrera
    WHERE solo_region IS NOT TRUE OR region_casa_matriz::VARCHAR = codigo_region
), judged AS (
    SELECT *, count(*) FILTER (compared >= 0) OVER (PARTITION BY request_id, list_name) >= 3 AS enough FROM scored
), eligible AS (
    SELECT *, 1 AS block, corte AS merit FROM judged WHERE enough AND compared >= 0
    UNION ALL SELECT *, 1, compared FROM judged WHERE NOT enough AND corte IS NOT NULL
    UNION ALL SELECT *, 2, ponderado FROM judged WHERE corte IS NULL
)
SELECT request_id, list_name, (row_number() OVER places)::INT AS position, codigo_carrera AS cod_carrera, ponderado,
       corte, margen
FROM eligible
WINDOW places AS (PARTITION BY request_id, list_name ORDER BY block, merit DESC NULLS LAST, codigo_carrera)
QUALIFY position <= 15
"""

REQUEST_TERRITORY_CONTEXT = f"""
WITH rates AS ({TERRITORY_ACCESS_RATES})
SELECT request_id, coalesce(c.level, g.level) AS level, coalesce(c.tasa, g.tasa) AS tasa, coalesce(c.n, g.n) AS n,
       coalesce(c.n < 100, false) AS few_cases, g.tasa AS tasa_region, lon, lat
FROM (SELECT DISTINCT * FROM advice_requests)
LEFT JOIN rates c ON c.level = 'comuna' AND c.code = codigo_comuna
LEFT JOIN rates g ON g.level = 'region' AND g.code = codigo_region
LEFT JOIN ({COMMUNE_CENTROIDS}) ON cod_comuna = codigo_comuna
"""

REGION_ACCESS_RANKING = f"""
SELECT code, coalesce(region, code) AS label, n, tasa, sum(tasa * n) OVER () / sum(n) OVER () AS national_tasa,
       100 * (tasa - national_tasa) AS diff_pp, row_number() OVER (ORDER BY tasa DESC, code)::INT AS position
FROM ({TERRITORY_ACCESS_RATES}) LEFT JOIN ({REGIONS}) ON codigo_region = code
WHERE level = 'region'
"""

REGION_COMMUNE_OPTIONS = f"""
WITH places AS ({TERRITORY_LABELS}),
regions AS (
    SELECT code, NOT EXISTS (FROM places c WHERE c.region_code = r.code) AS is_fallback
    FROM places r WHERE level = 'region'
)
SELECT r.code AS region_code, c.code AS comuna_code, c.label AS comuna_label,
       row_number() OVER (PARTITION BY r.code ORDER BY c.label NULLS LAST, c.code)::INT AS position, is_fallback
FROM regions r JOIN places c ON c.level = 'comuna' AND (is_fallback OR c.region_code = r.code)
"""

PROGRAMME_FACT_SHEET = f"""
SELECT codigo_carrera,
       list_sum([0, car_vacantes_pace, cdp_vacantes_especiales, vacantes_genero])::BIGINT AS vacantes_especiales,
       vacantes_especiales + coalesce(vacantes_1sem, 0) + coalesce(vacantes_2sem, 0) AS vacantes_total,
       {ACADEMIC_WEIGHT} AS peso_academico,
       CASE WHEN peso_academico < 99 THEN 100 - peso_academico ELSE 0 END AS peso_especial,
       CASE WHEN pct_hycs > 0 AND pct_cien > 0 THEN 'both' WHEN pct_hycs > 0 THEN 'history'
            WHEN pct_cien > 0 THEN 'science' END AS electivo,
       corte, cupos, coalesce(f.n_postula, 0) AS n_postula, coalesce(f.n_sel, 0) AS n_sel,
       coalesce(f.n_matric_total, 0) AS n_matric_total, f.n_sel / nullif(f.n_postula, 0) AS tasa_seleccion,
       replace(format('{{:,}}', coalesce(f.n_postula, 0)), ',', '.') AS postula_text
FROM ({_PROGRAMMES_WITH_CUTOFFS}) LEFT JOIN ({PROGRAMME_ENROLMENT_FUNNEL}) f ON f.cod_carrera = codigo_carrera AND f.anio = 2026
"""

PROGRAMME_WEIGHT_PROFILE = f"""
WITH weights AS (
    FROM ({PROGRAMMES}) UNPIVOT INCLUDE NULLS (pct FOR score IN (
        pct_notas AS ptje_nem, pct_ranking AS ptje_ranking, pct_leng AS clec, pct_mate1 AS mate1, pct_mate2 AS mate2,
        pct_hycs AS hcsoc, pct_cien AS cien))
), achieved AS (
    SELECT cod_carrera_pref AS codigo_carrera, score, points
    FROM ({ACCESS_COHORT_BUILD}) UNPIVOT (points FOR score IN (ptje_nem, ptje_ranking, {listed(TESTS)}))
    WHERE cohorte = 2026 AND acceso_1pref = 1
)
SELECT codigo_carrera, score, coalesce(pct, 0) AS weight, score IN ('hcsoc', 'cien') AS is_elective,
       count(points) AS n_selected, avg(points) AS mean_selected
FROM weights LEFT JOIN achieved USING (codigo_carrera, score)
GROUP BY ALL
"""

GRADUATE_GENDER_SPLIT = f"""
SELECT grain, name, institucion, gender, pct
FROM (SELECT *, 100 - pct_muj - pct_hom AS other FROM ({GRADUATE_STATISTICS}))
UNPIVOT (pct FOR gender IN (pct_muj AS women, pct_hom AS men, other))
WHERE gender <> 'other' OR pct > 0.5
"""

PROGRAMME_GRADUATE_MATCH = f"""
WITH figures AS ({GRADUATE_STATISTICS}),
careers AS (SELECT name FROM figures WHERE grain = 'carrera' AND name <> ''),
tried AS (
    SELECT codigo_carrera, univ_u,
           (FROM careers WHERE name = carrera_u) AS by_name,
           (FROM careers WHERE name = trim(split_part(split_part(carrera_u, ' (', 1), ' - ', 1))) AS by_base,
           (SELECT first(name ORDER BY length(name) DESC, name) FROM careers WHERE contains(carrera_u, name)) AS inside,
           (SELECT name FROM figures WHERE grain = 'area' AND name = area) AS by_area
    FROM ({CATALOGUE_ENRICH}) WHERE fila IN (SELECT fila FROM ({PROGRAMMES}))
)
SELECT codigo_carrera,
       CASE WHEN by_name IS NOT NULL THEN 'exact' WHEN by_base IS NOT NULL THEN 'base'
            WHEN inside IS NOT NULL THEN 'contained' WHEN by_area IS NOT NULL THEN 'area' ELSE 'none' END AS tier,
       s.name AS matched, s.n, s.pct_muj, s.edad_mediana, i.n AS n_inst, i.edad_mediana AS edad_mediana_inst
FROM (SELECT *, coalesce(by_name, by_base, inside) AS career FROM tried)
LEFT JOIN figures s ON s.name = coalesce(career, by_area) AND s.grain = if(career IS NULL, 'area', 'carrera')
LEFT JOIN figures i ON i.name = career AND i.grain = 'carrera_inst' AND i.institucion = univ_u
"""
