"""Statistical defaults shared by all jobs. Changing any of them affects published results."""

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5
REPEATS = 3

# Miscoverage rate: the maximum fraction of cases whose label falls outside the conformal band.
CONFORMAL_ALPHA = 0.1

# Patients whose novelty score exceeds this quantile of the training scores are flagged.
NOVELTY_QUANTILE = 0.975

# Decision threshold for uncalibrated models, and the range that learned thresholds are clipped to.
DEFAULT_THRESHOLD = 0.5
THRESHOLD_RANGE = (0.01, 0.99)

# Minimum probabilities for the Moderate and High risk levels.
MODERATE_RISK_THRESHOLD = 0.33
HIGH_RISK_THRESHOLD = 0.66

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

BOOTSTRAP_RESAMPLES = 2000

# Reference model that studies compare all other models against.
MAIN_MODEL = "transformer"
