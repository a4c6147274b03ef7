"""Integer encodings for the categorical patient columns.

Exploration and the models use different encodings, and downstream consumers depend on each. For
example, Urban is 0 for exploration and 1 for the models.
"""

import math

from ledgerward.functions.categories import Bands
from ledgerward.sources.datasets import ENCODED_PATIENTS

# Encodings for the exploration export and its correlation matrix.
EXPLORATION_CODES = {
    "gender": {"Male": 0, "Female": 1},
    "ever_married": {"No": 0, "Yes": 1},
    "work_type": {
        "Private": 1,
        "Self-employed": 2,
        "Govt_job": 3,
        "children": 4,
        "Never_worked": 5,
    },
    "residence_type": {"Urban": 0, "Rural": 1},
    "smoking_status": {
        "formerly smoked": 1,
        "never smoked": 2,
        "smokes": 3,
        "Unknown": 4,
    },
}

# Encodings for the training table, the patient graph and the live feeds.
MODEL_CODES = {
    "gender": {"Male": 0, "Female": 1},
    "ever_married": {"No": 0, "Yes": 1},
    "work_type": {
        "Never_worked": 0,
        "children": 1,
        "Govt_job": 2,
        "Private": 3,
        "Self-employed": 4,
    },
    "residence_type": {"Rural": 0, "Urban": 1},
    "smoking_status": {
        "never smoked": 0,
        "smokes": 1,
        "formerly smoked": 2,
        "Unknown": 3,
    },
}

# Bins for the `age_range` feature, mapping each code to its inclusive upper bound.
AGE_RANGES = Bands({0: 11, 1: 18, 2: 26, 3: 59, 4: math.inf})

CATEGORICAL_COLUMNS = list(MODEL_CODES)
FEATURE_COLUMNS = [
    name for name in ENCODED_PATIENTS.columns if name not in ("id", "stroke")
]
