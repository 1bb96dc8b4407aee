"""DuckDB SQL reference queries for the feature jobs. Tests compare each job's output with its query."""

from cutline.plans.data.sql import (
    ACCESS_COHORT_BUILD,
    FIRST_CHOICE_TABLE,
    GRADES,
    BACKGROUND_COLUMNS,
    TESTS,
    listed,
)

CATEGORY_ENCODER_FIT = f"""
WITH seen AS (
    SELECT column_name, coalesce(written, '__NA__') AS value, count(*) AS n
    FROM (SELECT * FROM ({ACCESS_COHORT_BUILD}) WHERE cohorte = 2025)
    UNPIVOT INCLUDE NULLS (written FOR column_name IN ({listed(BACKGROUND_COLUMNS)}))
    GROUP BY ALL
), capped AS (
    SELECT column_name, n,
           CASE WHEN count(*) OVER (PARTITION BY column_name) > 254
                 AND row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) > 253
                THEN '__OTRAS__' ELSE value END AS value
    FROM seen
    UNION ALL SELECT unnest({list(BACKGROUND_COLUMNS)}), 0, '__OTRAS__'
)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY sum(n) = 0, value) - 1)::INT AS code,
       sum(n)::BIGINT AS n
FROM capped GROUP BY column_name, value
"""


def _encode_category(name: str) -> str:
    return f"""(
    SELECT first(code ORDER BY value = '__OTRAS__') FROM codes
    WHERE column_name = '{name}' AND value IN (coalesce(c.{name}, '__NA__'), '__OTRAS__')) AS {name}"""


COHORT_FEATURE_MATRIX = f"""
WITH codes AS ({CATEGORY_ENCODER_FIT})
SELECT id_aux, cod_carrera_pref, CASE cohorte WHEN 2025 THEN 'train' ELSE 'test' END AS split, acceso_1pref,
       {listed(GRADES)}, corte_anterior, cupos_anterior, es_carrera_nueva, {listed(map(_encode_category, BACKGROUND_COLUMNS))}
FROM ({ACCESS_COHORT_BUILD}) c
"""

_NUMERIC_FEATURES = (
    *GRADES,
    *TESTS,
    "ptje_pref",
    "margen_puntaje",
    "vacantes_1sem",
    "tiene_mate2",
    "es_reintento",
)
_CATEGORICAL_FEATURES = (
    "grupo_dependencia",
    "codigo_region",
    "rama_educacional",
    "tipo_pref",
)


def _standardise(name: str) -> str:
    return f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
    ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}"""


FEATURE_IMPUTE_SCALE = f"""
WITH filled AS (
    SELECT id_aux, cod_carrera_pref,
           {listed(f"coalesce({name}, median({name}::DOUBLE) OVER ()) AS {name}" for name in _NUMERIC_FEATURES)},
           {listed(f"coalesce({name}, 'desconocido') AS {name}" for name in _CATEGORICAL_FEATURES)}
    FROM ({FIRST_CHOICE_TABLE})
)
SELECT id_aux, cod_carrera_pref, {listed(map(_standardise, _NUMERIC_FEATURES))},
       {listed(f"(dense_rank() OVER (ORDER BY {name}) - 1)::INT AS {name}_slot" for name in _CATEGORICAL_FEATURES)}
FROM filled
"""
