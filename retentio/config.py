"""Domain constants of the early-warning job.

Everything a job needs to know about the learning-analytics tables lives here so
one configuration object reaches every operator: registration keys, the cutoff
day, label definitions, ordered category domains and audit roles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

RUN = ("code_module", "code_presentation")
REGISTRATION_KEY = ("code_module", "code_presentation", "id_student")
PERSON = "id_student"
CUTOFF_DAY = 30
CAPACITY = 0.25

# Ordered category domains, lowest first.
IMD_BANDS = ("0-10%", "10-20%", "20-30%", "30-40%", "40-50%",
             "50-60%", "60-70%", "70-80%", "80-90%", "90-100%")
AGE_BANDS = ("0-35", "35-55", "55<=")
EDUCATION_LEVELS = ("No Formal quals", "Lower Than A Level", "A Level or Equivalent",
                    "HE Qualification", "Post Graduate Qualification")
FINAL_RESULTS = ("Distinction", "Pass", "Fail", "Withdrawn")
GENDERS = ("M", "F")
DISABILITY = ("Y", "N")

# Known label defects and their repair.
IMD_REPAIRS = {"10-20": "10-20%"}

ORDERED_DOMAINS = {
    "imd_band": IMD_BANDS,
    "age_band": AGE_BANDS,
    "highest_education": EDUCATION_LEVELS,
    "final_result": FINAL_RESULTS,
}
FLAG_DOMAINS = {"gender": GENDERS, "disability": DISABILITY}

NON_COMPLETION_RESULTS = ("Withdrawn", "Fail")

# Audit roles.
SENSITIVE_COLUMNS = ("gender", "disability", "imd_band", "age_band", "region", "highest_education")
DIRECT_IDENTIFIERS = ("id_student",)
PROTECTED_ATTRIBUTES = ("gender", "age_band", "disability", "imd_band")
BIAS_ATTRIBUTES = ("imd_band", "disability", "gender", "age_band", "highest_education")
QUASI_IDENTIFIERS = ("gender", "region", "age_band", "imd_band", "highest_education", "disability")

# The nineteen model features in order, by family.
REGISTRATION_FEATURES = ("num_of_prev_attempts", "studied_credits", "date_registration",
                         "date_registration_missing")
ASSESSMENT_FEATURES = ("n_due_by_30", "n_submitted_by_30", "n_banked_by_30",
                       "submit_rate_by_30", "mean_score_by_30")
ACTIVITY_FEATURES = ("clicks_pre_start", "clicks_0_29", "clicks_wk1", "clicks_wk2", "clicks_wk3",
                     "clicks_wk4", "active_days_0_29", "distinct_sites_0_29", "first_active_day",
                     "no_vle_activity")
FEATURES = REGISTRATION_FEATURES + ASSESSMENT_FEATURES + ACTIVITY_FEATURES
CONTEXT_COLUMNS = ("code_module",)
LABELS = ("label_withdrew_after_30", "label_non_completion")
FORBIDDEN_COLUMNS = ("final_result", "date_unregistration", "left_by_day_30", "label_conflict",
                     "in_population", "id_student", "learner_key") + LABELS + SENSITIVE_COLUMNS

# Weekly buckets of the first 30 days (inclusive day ranges).
WEEKS = ((0, 6), (7, 13), (14, 20), (21, 29))

MODULES = ("AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "GGG")

# Small-cell suppression and fairness gating.
SUPPRESS_BELOW = 10
GATE_MIN_POSITIVES = 100
MONITOR_MIN_POSITIVES = 50
GAP_LIMIT = 0.05
P_VALUE_LIMIT = 0.05


@dataclass(frozen=True)
class LearnerPreset:
    """One configuration passed through every job so cutoff, capacity and k agree."""

    keys: tuple = REGISTRATION_KEY
    person: str = PERSON
    cutoff: int = CUTOFF_DAY
    capacity: float = CAPACITY
    k_anonymity: int = 5
    test_period: str = "2014J"
    suppress_below: int = SUPPRESS_BELOW
    gate_min_positives: int = GATE_MIN_POSITIVES
    protected: tuple = PROTECTED_ATTRIBUTES
    extra: dict = field(default_factory=dict)


DEFAULT = LearnerPreset()
