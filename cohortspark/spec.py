"""Study constants: feature vocabulary, folds, cut-offs and concept names.

The values here are data spellings of the study's concept names and must be
kept exactly as written (dots, hyphens and capitals are part of the name).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Code systems in the order the packed extract lists them; the order also
# decides which row of an episode counts as its "first" row.
CODE_SYSTEMS = ("ICD10CM", "RXNORM", "CPT", "LOINC")

# Packed-list column of the extract for each code system.
SYSTEM_COLUMNS = {
    "ICD10CM": "DX_Codes",
    "RXNORM": "Meds_RXNORM",
    "CPT": "CPT_Codes",
    "LOINC": "ObsrvtnData_Obsrvtn_Array",
}

# Separator of packed lists: exactly a semicolon and one space.
LIST_SEPARATOR = "; "

# The 52 concepts of the feature vocabulary, as spelled in the value sets.
FEATURE_VOCABULARY = (
    "AntidepressantMedication", "UncomplicatedBirth", "Anxiety", "Hypertension",
    "Autoimmune", "Depression", "BetaBlockers", "Vomiting", "CesareanBirth",
    "Migraine", "Cervix-Infection", "Preeclampsia", "Pharyngitis", "Sleep",
    "Complication-FetalStress", "Diarrhea", "Mood", "Complication-BloodOxygen",
    "Complication-AlcoholUse", "Complication-IllicitDrugUse", "Hypothyroidism",
    "Inflammation", "PregnancyOverseeing-Age35plus",
    "Pregnancyorotherrelateddiagnoses", "Complication-Obesity",
    "Complication-Smoking", "GestationalDiabetes", "Hemoglobin",
    "Complication-HxHypertension", "HighRiskPregnancy", "MentalDisorders",
    "Obesity", "Smoking", "MentalDisorder", "ThreatenedAbortion",
    "ThreatenedMiscarriage", "MaternalCare", "PrematureLabor", "EmergencyVisits",
    "AbdominalPain", "FalseLabor", "PlacentaPlacement", "Screening",
    "MoreThanOneFetusPerUterus", "Placenta", "Hemorrage",
    "PregnancyOverseeing-HistoryPretermLabor",
    "PregnancyOverseeing-FollowingNeglect", "PretermLabor",
    "UrinaryTract-Infection", "HeartIrregularities", "Smoke",
)

# Related concepts whose counts are added into one feature: output -> parts.
FOLDS = (
    ("Obesity", ("Obesity", "Complication-Obesity")),
    ("Smoking", ("Smoking", "Complication-Smoking")),
    ("MentalDisorders", ("MentalDisorders", "MentalDisorder")),
    ("Hypertension", ("Hypertension", "Complication-HxHypertension")),
    ("PrenatalDepressionInd", ("AntidepressantMedication", "Depression")),
)

# Raw concept spellings renamed by the long stage and by the wide stages.
LONG_RENAMES = {"Cesarean": "CesareanBirth"}
WIDE_RENAMES = {"Emergency Visits": "EmergencyVisits"}

# Concepts that define history and exclusion.
DEPRESSION_HISTORY_CONCEPTS = ("Depression", "AntidepressantMedication")
ABORTIVE_CONCEPT = "AbortiveOutcome"
DEPRESSION_CONCEPT = "Depression"
SLEEP_CONCEPT = "Sleep"

# Screening cut-offs: PHQ >= 5 and EPDS >= 14 flag a positive screen.
PHQ_CUTOFF = 5
EPDS_CUTOFF = 14

# Periods: 0..3 are prenatal, 4 and later postnatal; snapshots 0..8.
LAST_PRENATAL_PERIOD = 3
FIRST_POSTNATAL_PERIOD = 4
HORIZONS = tuple(range(9))

# Columns removed from snapshots before the lasso study.
LASSO_DROPPED = ("PostnatalSleep", "marital_status", "hisp_latino_p", "race",
                 "PregnancyOverseeing-Age35plus", "NonMinority")


def folded_features(vocabulary=FEATURE_VOCABULARY, folds=FOLDS):
    """Feature names after folding: unfolded concepts in vocabulary order,
    fold outputs in place of their first part; a fold output that is not a
    concept itself (PrenatalDepressionInd) goes last."""
    parts = {p for _, ps in folds for p in ps}
    outputs = {out: ps for out, ps in folds}
    names = []
    for concept in vocabulary:
        if concept in outputs:
            names.append(concept)
        elif concept not in parts:
            names.append(concept)
    names.extend(out for out in outputs if out not in vocabulary)
    return tuple(names)


@dataclass(frozen=True)
class StudySpec:
    """Everything the study hard-codes, as one immutable value."""

    vocabulary: tuple = FEATURE_VOCABULARY
    folds: tuple = FOLDS
    phq_cutoff: int = PHQ_CUTOFF
    epds_cutoff: int = EPDS_CUTOFF
    horizons: tuple = HORIZONS
    lasso_dropped: tuple = LASSO_DROPPED
    seed: int = 5
    trials: int = 10
    cv_folds: int = 10
    path_length: int = 100
    holdout_fraction: float = 0.1
    train_fraction: float = 0.8
    extra: dict = field(default_factory=dict)

    @property
    def features(self):
        return folded_features(self.vocabulary, self.folds)


DEFAULT_SPEC = StudySpec()
