"""Code values, thresholds and column names for student records."""

from datetime import date

PERSON = "person_uid"
SCHOOL = "institution"
COURSE = "course_identification"
PERIOD = "academic_period"
ENTRY_PERIOD = "profile_academic_period"

# Codes that define the cohorts.
UNDERGRADUATE = "UG"
FIRST_TIME_FULL_TIME = "Y"
MAIN_CAMPUS = "PWL"
BEGINNER_POPULATIONS = ("B", "SB")
SUMMER_TERM = "30"

# Term GPA snapshot and type codes.
FINAL_SNAPSHOT = "TERM_END"
CENSUS_SNAPSHOT = "CENSUS"
INSTITUTIONAL_GPA = "I"
OVERALL_GPA = "O"

# Prior education codes. Placeholder codes indicate an unknown school.
HIGH_SCHOOL = "H"
PLACEHOLDER_SCHOOLS = ("UNKHSC", "UNKHS1", "UNKHS2", "UNKHS3")
CORE_SUBJECT = "CORE"
MAIN_SUBJECTS = ("CORE", "ENGL", "MATH", "SCIE", "SOCS", "LANG")

# A school GPA above this value is on a 10-point or 100-point scale.
SCHOOL_SCALE_MAX = 5

# Maps each school grading scale to the maximum value interpreted as being on that scale.
GRADING_SCALES = {4: SCHOOL_SCALE_MAX, 10: 10, 100: 100}

# A group mean is used only if it is based on more than this many prior students.
MIN_SUPPORT = 25

# Probation means GPA <= its threshold; the other GPA labels mean GPA < their threshold.
PROBATION_THRESHOLD = 2.0
GPA_LABEL_THRESHOLDS = {
    "gpa_225_ind": 2.25,
    "gpa_25_ind": 2.5,
    "gpa_275_ind": 2.75,
    "gpa_3_ind": 3.0,
    "gpa_325_ind": 3.25,
    "gpa_35_ind": 3.5,
    "gpa_375_ind": 3.75,
    "gpa_4_ind": 4.0,
}
LABEL_GPA = "first_term_term_gpa"
PROBATION = "probation_ind"
LABELS = (PROBATION, *GPA_LABEL_THRESHOLDS)

# One-hot indicator column names, keyed by demographic attribute and code.
DEMOGRAPHIC_CODES = {
    "citizenship_ind": {"N": "citizenship_ind_n", "Y": "citizenship_ind_y"},
    "gender": {"M": "gender_m", "F": "gender_f"},
    "reporting_ethnicity_code": {
        "A": "race_amind",
        "B": "race_white",
        "C": "race_black",
        "D": "race_asian",
        "F": "race_nathaw",
        "I": "race_int",
        "X": "race_2more",
        "Y": "race_hisplat",
        "Z": "race_unk",
    },
}
INDICATORS = tuple(
    name for codes in DEMOGRAPHIC_CODES.values() for name in codes.values()
)
NUMERIC_FEATURES = (
    *INDICATORS,
    "hs_inst_gpa",
    "num_students_for_inst_gpa",
    "hs_gpa_vs_hs_inst_gpa_diff",
    "hs_core_gpa",
)

# The built-in queries run as of the extract date, when the incoming period had just started.
EXTRACT_DATE = date(2024, 9, 16)
INCOMING_PERIOD = "202510"
