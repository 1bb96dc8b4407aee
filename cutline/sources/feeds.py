"""Schemas and delimited file settings for the raw feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from cutline.domain import (
    AGE_BRACKETS,
    GRADE_COLUMNS,
    BACKGROUND_COLUMNS,
    PREVIOUS_YEAR,
    SEMESTER_VACANCIES,
    SESSION_SCORE_COLUMNS,
    SPECIAL_VACANCIES,
    TESTS,
    WEIGHT_COLUMNS,
)

LATIN_1 = "ISO-8859-1"
YEAR = "anio"
LINE_NUMBER = "fila"


@dataclass(frozen=True)
class Feed:
    """A source table stored either as ``<name>.parquet`` or as delimited files with a header.

    Attributes:
        columns: Mapping of column names to Spark types.
        published_as: File name prefixes used by the publisher. ``name`` is also accepted as a prefix.
        yearly: Whether the year is parsed from the file name, right after the prefix, instead of read from a column.
        only_year: The single year this feed covers. Files with a different year in their name are skipped.
        headers: Mapping of normalised source headers to column names, where they differ.
        optional: Columns that may be missing from a file.
        strict: Integer columns where invalid values fail the load instead of becoming null.
    """

    name: str
    columns: Mapping[str, str]
    separator: str = ";"
    encoding: str = "UTF-8"
    published_as: tuple[str, ...] = ()
    yearly: bool = False
    only_year: int | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    strict: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def file_stems(self) -> tuple[str, ...]:
        return (f"{self.name}_" if self.yearly else self.name, *self.published_as)

    @property
    def path_pattern(self) -> str:
        """Regex matching the paths of the feed's CSV files or part files. Group 1 captures the year, if present."""
        stem_pattern = "|".join(stem.replace("*", "[^/]*") for stem in self.file_stems)
        year_pattern = "([0-9]{4})" if self.yearly else "(?:_?(20[0-9]{2})(?![0-9]))?"
        return rf"/(?:{stem_pattern}){year_pattern}[^/]*\.csv(?:/[^/]+\.csv)?$"


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_PREFERENCE_COLUMNS = {
    "orden_pref": "int",
    "cod_carrera_pref": "bigint",
    "estado_pref": "int",
    "tipo_pref": "string",
    "ptje_pref": "string",
}

PREFERENCES = Feed(
    "preferences",
    {"id_aux": "string", YEAR: "int", **_PREFERENCE_COLUMNS},
    encoding=LATIN_1,
    published_as=("ArchivoD_Adm",),
    yearly=True,
)

PROFILES = Feed(
    "applicant_profiles",
    {
        "id_aux": "string",
        YEAR: "int",
        **_columns_of_type(
            "string",
            *BACKGROUND_COLUMNS,
            *GRADE_COLUMNS,
            *SESSION_SCORE_COLUMNS,
            "rindio_proceso_actual",
        ),
    },
    published_as=("ArchivoC_Adm",),
    yearly=True,
    optional=(*SESSION_SCORE_COLUMNS, "rindio_proceso_actual"),
)

# The wide format repeats these columns for each preference slot. The score column has two naming variants.
HISTORY_SLOTS = 20
HISTORY_SLOT_COLUMNS = {
    "cod_carrera_pref_{:02d}": "bigint",
    "estado_pref_{:02d}": "int",
    "ptje_pref_{:02d}": "string",
    "ptje_pref{:02d}": "string",
}
APPLICANT_STATUS_COLUMNS = (
    "sit_postulante",
    "sit_postulante_bea",
    "sit_postulante_pace",
)

HISTORY = Feed(
    "applications_history",
    {
        "id_aux": "string",
        YEAR: "int",
        **_columns_of_type("string", *APPLICANT_STATUS_COLUMNS),
        **{
            template.format(slot): data_type
            for slot in range(1, HISTORY_SLOTS + 1)
            for template, data_type in HISTORY_SLOT_COLUMNS.items()
        },
        **_PREFERENCE_COLUMNS,
    },
    separator=",",
    published_as=("dataAdmision",),
    optional=tuple(f"ptje_pref{slot:02d}" for slot in range(1, HISTORY_SLOTS + 1)),
)

ENROLMENTS = Feed(
    "enrolments",
    {
        "id_aux": "string",
        "codigo": "bigint",
        "preferencia": "int",
        "ptje_pond": "string",
        "via": "int",
    },
    published_as=("ArchivoMatr_Adm",),
    only_year=PREVIOUS_YEAR,
    strict=("codigo", "preferencia"),
)

INSTITUTION_DESCRIPTION_COLUMNS = (
    "clasificacion_institucion",
    "nombre_institucion",
    "acreditacion_institucional",
    "nombre_region",
    "nombre_provincia",
    "nombre_comuna",
    "nombre_carrera",
    "area_conocimiento",
    "nivel_global",
    "modalidad",
    "jornada",
)
INSTITUTION_METRIC_COLUMNS = (
    "total_matricula",
    "total_mujeres",
    "total_hombres",
    "total_no_binarios",
    "total_primer_ano",
    "promedio_edad_carrera",
    "promedio_edad_mujer",
    "promedio_edad_hombre",
    "promedio_edad_no_binario",
)

INSTITUTION_ENROLMENT = Feed(
    "institution_enrolment",
    _columns_of_type(
        "string",
        "ano",
        "codigo_carrera",
        *INSTITUTION_DESCRIPTION_COLUMNS,
        *INSTITUTION_METRIC_COLUMNS,
        "pct_cobertura_tes",
    ),
    separator=",",
    published_as=("dataMatricula",),
    headers={
        "clasificacion_institucion_nivel_1": "clasificacion_institucion",
        "region": "nombre_region",
        "provincia": "nombre_provincia",
        "comuna": "nombre_comuna",
        "area_del_conocimiento": "area_conocimiento",
        "total_matricula_mujeres": "total_mujeres",
        "total_matricula_hombres": "total_hombres",
        "total_matricula_primer_ano": "total_primer_ano",
    },
    optional=("total_no_binarios", "promedio_edad_no_binario", "pct_cobertura_tes"),
)

GRADUATE_METRIC_COLUMNS = (
    "total_titulaciones",
    "titulaciones_mujeres",
    "titulaciones_hombres",
    "promedio_edad",
    *AGE_BRACKETS,
)

GRADUATES = Feed(
    "graduates",
    _columns_of_type(
        "string",
        "ano",
        "area_carrera_generica",
        "nombre_institucion",
        *GRADUATE_METRIC_COLUMNS,
    ),
    encoding=LATIN_1,
    published_as=("TITULADO_*_web_",),
    headers={
        "titulaciones_mujeres_por_programa": "titulaciones_mujeres",
        "titulaciones_hombres_por_programa": "titulaciones_hombres",
        "promedio_edad_programa": "promedio_edad",
        "rango_de_edad_15_a_19_anos": "edad_15_19",
        "rango_de_edad_20_a_24_anos": "edad_20_24",
        "rango_de_edad_25_a_29_anos": "edad_25_29",
        "rango_de_edad_30_a_34_anos": "edad_30_34",
        "rango_de_edad_35_a_39_anos": "edad_35_39",
        "rango_de_edad_40_y_mas_anos": "edad_40_mas",
    },
)

REQUESTS = Feed(
    "advice_requests",
    {
        "request_id": "bigint",
        "sent_at": "timestamp_ntz",
        "cod_carrera": "bigint",
        **_columns_of_type("double", *GRADE_COLUMNS),
        **_columns_of_type("string", *BACKGROUND_COLUMNS),
        **_columns_of_type("double", *TESTS, "ptje_pref_override"),
        "modo_orden": "string",
        "solo_region": "boolean",
        **_columns_of_type("bigint", "cod_alternativa_1", "cod_alternativa_2"),
    },
)

OFFER = Feed(
    "programme_offer",
    {
        **_columns_of_type("bigint", LINE_NUMBER, "codigo_carrera"),
        **_columns_of_type("string", "nombre_carrera", "nombre_universidad"),
        **_columns_of_type(
            "int", "region_casa_matriz", *SEMESTER_VACANCIES, *SPECIAL_VACANCIES
        ),
        **_columns_of_type("double", "ponderado_minimo", *WEIGHT_COLUMNS),
        "exige_mate2": "string",
    },
    encoding=LATIN_1,
    published_as=("OfertaAcad",),
)

TERRITORY_CODES = Feed(
    "territory_codes",
    {
        LINE_NUMBER: "bigint",
        **_columns_of_type(
            "string", "cod_reg", "region_nombre", "cod_comuna", "com_nombre"
        ),
    },
)

CODEBOOK_CELLS = ("celda_1", "celda_2", "celda_3")
CODEBOOK = Feed(
    "codebook_lines",
    {LINE_NUMBER: "bigint", **_columns_of_type("string", *CODEBOOK_CELLS)},
)

COMMUNE_SHAPES = Feed(
    "commune_shapes", {LINE_NUMBER: "bigint", "codregion": "int", "feature": "string"}
)

AREA_RULES = Feed(
    "area_rules", {"palabra": "string", "prioridad": "int", "area": "string"}
)

RECORD_FEEDS = (
    PREFERENCES,
    PROFILES,
    HISTORY,
    ENROLMENTS,
    INSTITUTION_ENROLMENT,
    GRADUATES,
    REQUESTS,
)
LOOKUP_FEEDS = (OFFER, TERRITORY_CODES, CODEBOOK, COMMUNE_SHAPES, AREA_RULES)
FEEDS = {feed.name: feed for feed in (*RECORD_FEEDS, *LOOKUP_FEEDS)}
