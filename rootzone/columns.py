"""Column and split names common to all datasets."""

SERIES = "composite_group_id"
TIME_INDEX = "time_idx"
SPLIT = "split"

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")
