"""Standard domain parameters, used by the operators as argument defaults."""

# Wear is not detectable early in an engine's life, so labels and estimates are capped at this many cycles.
RUL_CAP = 125

# A reading is labelled "fails soon" when its RUL is at most this many cycles.
HORIZON = 30

# Readings with a failure probability at or above this threshold are flagged.
PROBABILITY_THRESHOLD = 0.5

# Health bands from worst to best, and the exclusive upper RUL bounds of the first two.
BANDS = ("maintenance", "inspection", "healthy")
MAINTENANCE_THRESHOLD = 30
INSPECTION_THRESHOLD = 60

# Cycles of error over which the penalty grows by a factor of e, for early and late predictions.
EARLY_SCALE = 13
LATE_SCALE = 10

# Fraction of engines held out for testing, and the seed for all random operations.
TEST_FRACTION = 0.25
SEED = 42

# Number of trees in the random forest, and maximum iterations for logistic regression.
FOREST_TREES = 200
LOGISTIC_ITERATIONS = 1000

# Maximum tree depth and minimum rows per leaf. Two more levels reduce the error on unseen engines by under 1%.
FOREST_DEPTH = 12
FOREST_LEAF_SIZE = 25
