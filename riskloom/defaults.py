"""Default modelling and decision settings shared by all jobs."""

from fractions import Fraction

SEED = 42
HOLDOUT_FRACTION = Fraction(1, 5)
FOLD_COUNT = 5

# Applicants at or above this probability go to manual review.
OPERATING_THRESHOLD = 0.485
# Neutral classification threshold used for error counts and error analysis.
STANDARD_THRESHOLD = 0.5
# Minimum recall on applicants with payment difficulties that an operating threshold must achieve.
MIN_RECALL = Fraction(7, 10)
