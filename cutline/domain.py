"""Codes, scales and column groups of the admission system."""

CURRENT_YEAR = 2026
PREVIOUS_YEAR = CURRENT_YEAR - 1
COHORT_YEARS = (PREVIOUS_YEAR, CURRENT_YEAR)
# Each cohort needs the previous year's cutoffs.
MASTER_YEARS = (PREVIOUS_YEAR - 1, *COHORT_YEARS)

# Status codes of a ranked preference, and the name of the general admission route.
STATUS_SELECTED = 24
STATUS_WAITLISTED = 25
REGULAR = "REGULAR"

MANDATORY_TESTS = ("clec", "mate1")
OPTIONAL_TESTS = ("mate2", "hcsoc", "cien")
TESTS = MANDATORY_TESTS + OPTIONAL_TESTS
TEST_FLAGS = tuple(f"tiene_{test}" for test in OPTIONAL_TESTS)

# Test sessions in order of score precedence: regular, winter, previous year.
TEST_SESSIONS = ("reg_actual", "inv_actual", "reg_anterior")
SESSION_SCORE_COLUMNS = tuple(
    f"{test}_{session}" for session in TEST_SESSIONS for test in TESTS
)
REGULAR_SESSION_SCORE_COLUMNS = SESSION_SCORE_COLUMNS[: len(TESTS)]

GRADE_COLUMNS = ("promedio_notas", "porc_sup_notas", "ptje_nem", "ptje_ranking")
GRADE_SCORE_COLUMNS = ("ptje_nem", "ptje_ranking")
BACKGROUND_COLUMNS = (
    "grupo_dependencia",
    "rama_educacional",
    "codigo_region",
    "codigo_comuna",
)

# School type codes compared in the gap analyses.
PRIVATE_SCHOOL = "1"
MUNICIPAL_SCHOOL = "3"

# Valid ranges (inclusive). Scores from before SCALE_CHANGE_YEAR use the old scale.
SCORE_SCALE = (100, 1000)
OLD_SCORE_SCALE = (150, 850)
SCALE_CHANGE_YEAR = 2023
GRADE_AVERAGE_SCALE = (1, 7)
PERCENT_SCALE = (0, 100)

# Missing-value markers in the profile files. A bare "0" means missing, whereas "0,0" is a valid number.
BLANK_TOKENS = ("NA", "", " ")
ZERO_TOKENS = ("0",)
MISSING_TOKENS = BLANK_TOKENS + ZERO_TOKENS

# Programme weight columns (in percent) mapped to their score columns. Only the better elective counts.
CORE_WEIGHTS = {
    "pct_notas": "ptje_nem",
    "pct_ranking": "ptje_ranking",
    "pct_leng": "clec",
    "pct_mate1": "mate1",
    "pct_mate2": "mate2",
}
ELECTIVE_WEIGHTS = {"pct_hycs": "hcsoc", "pct_cien": "cien"}
WEIGHT_COLUMNS = (*CORE_WEIGHTS, *ELECTIVE_WEIGHTS)
# If the academic weights sum to less than this, a special test accounts for the remainder.
MIN_FULL_WEIGHT = 99

SEMESTER_VACANCIES = ("vacantes_1sem", "vacantes_2sem")
SPECIAL_VACANCIES = ("car_vacantes_pace", "cdp_vacantes_especiales", "vacantes_genero")

# Graduate count columns mapped to their age bracket bounds. The open-ended last bracket is assumed to span five years.
AGE_BRACKETS = {
    "edad_15_19": (15, 20),
    "edad_20_24": (20, 25),
    "edad_25_29": (25, 30),
    "edad_30_34": (30, 35),
    "edad_35_39": (35, 40),
    "edad_40_mas": (40, 45),
}

# Score differences are compared at this many decimal places to ignore floating-point noise.
MARGIN_DECIMALS = 6

# 1 if the applicant was selected in their first preference.
ACCESS_COLUMN = "acceso_1pref"
SEED = 42
