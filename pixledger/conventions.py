"""Naming and format conventions shared by the producers and consumers of a release."""

# Class directories and their numeric labels, the dataset splits, and the only recognised image suffix.
LABELS = {"good": 1, "defective": 0}
CLASSES = tuple(LABELS)
SPLITS = ("train", "test")
IMAGE_SUFFIX = ".jpg"

# Fraction of each class added by each successive release, test holdout fraction, and shuffle seed.
SLICE_RATIOS = (0.15, 0.35, 0.20, 0.30)
TEST_FRACTION = 0.2
SEED = 42

# Raw data root, release folder prefixes, and zero-padded width of the number in a released file name.
RAW_ROOT = "raw_data/"
STAGED_PREFIX = "split_ver_"
SERVED_PREFIX = "version_"
FILE_NUMBER_DIGITS = 8

# Default store names, as they appear in inventories, manifests and annotations.
RAW = "raw"
STAGING = "staging"
SERVING = "serving"

# Base-1024 size units and the time zone used for human-readable output.
SIZE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")
LOCAL_ZONE = "Asia/Seoul"

# The version log's server, schema and table, which together form its change data capture (CDC) topic name.
LOG_SERVER = "dbserver1"
LOG_SCHEMA = "public"
LOG_TABLE = "folder_log"
CHANGE_TOPIC = f"{LOG_SERVER}.{LOG_SCHEMA}.{LOG_TABLE}"

# Type and message of the event that triggers downstream training ("A new data set was uploaded to S3.").
READY_EVENT_TYPE = "trigger_action"
READY_MESSAGE = "S3에 새로운 데이터 셋이 업데이트 되었습니다. "
