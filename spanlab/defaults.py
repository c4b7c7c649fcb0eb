"""Default settings shared by operators, jobs and the command line."""

SEED = 42
N_FOLDS = 5

MAX_LEN = 1024
BATCH_SIZE = 8

EPOCHS = 5
ACCUMULATION_STEPS = 1
WEIGHT_DECAY = 0.001
PATIENCE = 5
MIN_GAIN = 0.001
