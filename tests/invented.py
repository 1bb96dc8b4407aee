"""Synthetic admissions data with known effects on scores and selection.

Latent ability raises both grades and test scores, and attending a private school adds ``PRIVATE_BONUS`` points to
every test. Each programme selects nearly all applicants who meet its yearly cutoff. Dirty records are also injected.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from cutline.domain import (
    CORE_WEIGHTS,
    GRADE_COLUMNS,
    MANDATORY_TESTS,
    BACKGROUND_COLUMNS,
    TESTS,
)
from cutline.sources import feeds
from tests.support import write_feed

APPLICANTS_PER_YEAR = 900
PRIVATE_BONUS = 60

CAREERS = (
    ["Ingeniería Lunar"] * 4
    + ["Ingeniería Polar"] * 17
    + ["Medicina Orbital"] * 2
    + ["Canto"]
)
PROGRAMMES = dict(enumerate(CAREERS, start=101))
POPULARITY_WEIGHTS = [1 + code % 4 for code in PROGRAMMES]
NEW_PROGRAMME = 201
UNWEIGHTED_PROGRAMME = 202
CLOSED_PROGRAMME = 999
OFFERED_PROGRAMMES = PROGRAMMES | {
    NEW_PROGRAMME: "Ingeniería Lunar",
    UNWEIGHTED_PROGRAMME: "Medicina Orbital",
}
WEIGHTS = {"pct_notas": 20.0, "pct_ranking": 20.0, "pct_leng": 30.0, "pct_mate1": 30.0}
SCHOOL_TYPES = {"1": "Privado", "2": "Subvencionado", "3": "Municipal"}
REGIONS = {"1": "Norte", "2": "Centro", "3": "Sur"}
GRADUATE_ROW = {"area_carrera_generica": "Ingeniería Lunar", "total_titulaciones": "60"}
COMMUNE_FEATURE = {
    "properties": {"cod_comuna": 101},
    "geometry": {
        "type": "Polygon",
        "coordinates": [[[-70, -30], [-71, -30], [-70, -31]]],
    },
}


def get_region(programme: int) -> int:
    return programme % len(REGIONS) + 1


def write_synthetic_feeds(output_dir: Path) -> None:
    rng = Random(7)
    preferences, profiles = _make_applications(rng)
    enrolments = [
        {"id_aux": row["id_aux"], "codigo": row["cod_carrera_pref"]}
        for row in preferences[::4]
        if (row["anio"], row["estado_pref"]) == (2025, 24)
    ]
    codebook = [
        "GRUPO_DEPENDENCIA",
        *[f"{code}. {label}" for code, label in SCHOOL_TYPES.items()],
    ]
    tables = [
        (feeds.PREFERENCES, preferences),
        (feeds.PROFILES, profiles),
        (feeds.HISTORY, [_make_wide_application(rng, i) for i in range(60)]),
        (feeds.ENROLMENTS, enrolments),
        (feeds.REQUESTS, _make_requests(rng)),
        (feeds.OFFER, _add_line_numbers(_make_offer())),
        (feeds.CODEBOOK, _add_line_numbers([{"celda_1": line} for line in codebook])),
        (
            feeds.TERRITORY_CODES,
            _add_line_numbers(
                [{"cod_reg": code, "region_nombre": REGIONS[code]} for code in REGIONS]
            ),
        ),
        (
            feeds.AREA_RULES,
            [{"palabra": "INGENIER", "prioridad": 1, "area": "Tecnología"}],
        ),
        (
            feeds.GRADUATES,
            [
                GRADUATE_ROW | {"nombre_institucion": name}
                for name in ("U. Lunar", "U. Polar")
            ],
        ),
        (
            feeds.COMMUNE_SHAPES,
            _add_line_numbers(
                [{"codregion": 1, "feature": json.dumps(COMMUNE_FEATURE)}]
            ),
        ),
    ]
    for feed, rows in tables:
        write_feed(output_dir, feed, rows)


def _add_line_numbers(rows: list[dict]) -> list[dict]:
    return [
        row | {"fila": line_number} for line_number, row in enumerate(rows, start=1)
    ]


def _format_raw_number(value: float | None) -> str:
    return "0" if value is None else f"{value:g}".replace(".", ",")


def _make_applicant(rng: Random) -> dict:
    ability = rng.gauss()
    school_type = rng.choice("123")
    region = rng.choice("123")
    nem = round(650 + 70 * ability + rng.gauss(sigma=30))
    mean_score = 620 + 70 * ability + (PRIVATE_BONUS if school_type == "1" else 0)
    tests_taken = [
        test for test in TESTS if test in MANDATORY_TESTS or rng.random() < 0.6
    ]
    return {
        "grupo_dependencia": school_type,
        "rama_educacional": rng.choice(["H1", "H2", "T1"]),
        "codigo_region": region,
        "codigo_comuna": f"{region}0{rng.randint(1, 3)}",
        "promedio_notas": round(3.5 + nem / 300, 2),
        "porc_sup_notas": min(max(round(50 - 25 * ability, -1), 10), 100),
        "ptje_nem": nem,
        "ptje_ranking": nem + rng.randint(0, 40),
        **{
            test: (
                round(mean_score + rng.gauss(sigma=35)) if test in tests_taken else None
            )
            for test in TESTS
        },
    }


def _make_applications(rng: Random) -> tuple[list[dict], list[dict]]:
    preferences, profiles = [], []
    for year in (2024, 2025, 2026):
        cutoffs = {
            code: 560 + code * 37 % 190 + rng.gauss(sigma=8) for code in PROGRAMMES
        }
        for i in range(APPLICANTS_PER_YEAR):
            applicant, applicant_key = _make_applicant(rng), {
                "id_aux": f"p{year}-{i}",
                "anio": year,
            }
            score = round(
                sum(
                    weight * applicant[CORE_WEIGHTS[name]]
                    for name, weight in WEIGHTS.items()
                )
                / 100
            )
            preferences += [
                {
                    **applicant_key,
                    "orden_pref": rank,
                    "cod_carrera_pref": code,
                    "estado_pref": 24 if score >= cutoffs[code] and i % 23 else 25,
                    "tipo_pref": "REGULAR" if i % 20 else "PACE",
                    "ptje_pref": _format_raw_number(score),
                }
                for rank, code in enumerate(
                    rng.choices(list(PROGRAMMES), POPULARITY_WEIGHTS, k=2), start=1
                )
            ]
            if year > 2024:
                profiles.append(applicant_key | _make_profile(applicant))
    _inject_dirty_data(
        preferences,
        rng,
        ptje_pref=["5d", "0", None],
        cod_carrera_pref=[None, 777],
        estado_pref=[None, 26],
    )
    _inject_dirty_data(
        profiles,
        rng,
        ptje_nem=["NA", None],
        clec_reg_actual=["", "1250"],
        grupo_dependencia=[" 1", "9", None],
    )
    return preferences, profiles


def _make_profile(applicant: dict) -> dict:
    return {
        **{name: applicant[name] for name in BACKGROUND_COLUMNS},
        **{name: _format_raw_number(applicant[name]) for name in GRADE_COLUMNS},
        **{f"{test}_reg_actual": _format_raw_number(applicant[test]) for test in TESTS},
    }


def _inject_dirty_data(rows: list[dict], rng: Random, **bad_values: list) -> None:
    """Write each bad value to a few random rows and append duplicates, modifying ``rows`` in place."""
    for column, values in bad_values.items():
        for value in values * 6:
            rng.choice(rows)[column] = value
    rows += rng.sample(rows, 30)


def _make_wide_application(rng: Random, index: int) -> dict:
    """Build a legacy wide-format application with a random first score, no second preference and a constant third score."""
    first_preference = {
        "cod_carrera_pref_01": 101,
        "ptje_pref01": _format_raw_number(round(rng.gauss(550, 60), 1)),
    }
    return {
        "id_aux": f"w{index}",
        "anio": 2018,
        **first_preference,
        "cod_carrera_pref_03": 102,
        "ptje_pref03": "500",
    }


def _make_offer() -> list[dict]:
    rows = [
        {
            "codigo_carrera": code,
            "nombre_carrera": career if code % 2 else f" {career.upper()}",
            "region_casa_matriz": get_region(code),
            "vacantes_1sem": code % 50,
            "car_vacantes_pace": 2,
            "ponderado_minimo": 500.0 + code * 37 % 190,
            **({} if code == UNWEIGHTED_PROGRAMME else WEIGHTS),
        }
        for code, career in OFFERED_PROGRAMMES.items()
    ]
    return [
        *rows,
        rows[0] | {"pct_notas": 90.0, "vacantes_1sem": 999},
        rows[1] | {"codigo_carrera": None},
    ]


def _make_requests(rng: Random) -> list[dict]:
    """Build requests with and without test scores, with grades in either format, and with all applicant data missing."""
    missing_column_sets = [
        (),
        TESTS,
        ("ptje_nem", "porc_sup_notas"),
        ("promedio_notas", "ptje_ranking", *TESTS),
        GRADE_COLUMNS,
    ]
    codes = [*OFFERED_PROGRAMMES, CLOSED_PROGRAMME]
    requests = [
        {
            "request_id": i,
            "sent_at": datetime(2026, 1, 1) + timedelta(hours=i),
            "cod_carrera": codes[i % len(codes)],
            **_make_applicant(rng),
            **dict.fromkeys(missing_column_sets[i % len(missing_column_sets)]),
            "modo_orden": rng.choice(["alcanzo", "prob", None]),
            "solo_region": rng.choice([True, False, None]),
            "cod_alternativa_1": rng.choice([*codes, None]),
            "cod_alternativa_2": rng.choice([101, CLOSED_PROGRAMME, None]),
        }
        for i in range(60)
    ]
    requests[0] |= dict.fromkeys((*GRADE_COLUMNS, *TESTS, *BACKGROUND_COLUMNS))
    requests[5] |= {
        "clec": 0.0,
        "mate2": float("nan"),
        "grupo_dependencia": "",
        "codigo_comuna": "nowhere",
    }
    requests[10] |= {"ptje_pref_override": 700.0}
    return requests + requests[:4]
