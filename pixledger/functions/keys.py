"""Parse and build object keys, folder names and file names.

Patterns end in ``\\z`` because ``$`` would also match before a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixledger.conventions import (
    CLASSES,
    FILE_NUMBER_DIGITS,
    IMAGE_SUFFIX,
    LABELS,
    SERVED_PREFIX,
    SPLITS,
    STAGED_PREFIX,
)

# Eighteen digits always fit in a BIGINT.
_NUMBER_PATTERN = "([0-9]{1,18})"
_SPLIT_AND_CLASS_PATTERN = f"(?:{'|'.join(SPLITS)})/(?:{'|'.join(CLASSES)})/"


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _extract_number(text: Column, pattern: str) -> Column:
    return _null_if_empty(F.regexp_extract(text, pattern, 1)).cast("long")


def top_folder(key: Column) -> Column:
    """Return the first segment of a key with its trailing slash; null for a root-level key."""
    return _null_if_empty(F.left(key, F.instr(key, "/")))


def strip_top_folder(key: Column) -> Column:
    """Remove the top-level folder from a key."""
    return F.substr(key, F.instr(key, "/") + 1)


def base_name(key: Column) -> Column:
    """Return the part of a key after its last slash."""
    return F.substring_index(key, "/", -1)


def directory_of(key: Column) -> Column:
    """Return the parent directory of a key with its trailing slash; empty for a root-level key."""
    return F.left(key, F.length(key) - F.length(base_name(key)))


def key_segment(key: Column, position: int) -> Column:
    """Return the key segment at a 1-based position; empty if out of range."""
    return F.split_part(key, F.lit("/"), F.lit(position))


def key_depth(key: Column) -> Column:
    """Count the slashes in a key."""
    return F.length(key) - F.length(F.replace(key, F.lit("/")))


def enclosing_directories(key: Column) -> Column:
    """Return the empty root prefix, followed by every prefix of the key that ends in a slash."""
    slash = F.lit("/")

    def prefix_at_depth(depth: Column) -> Column:
        return F.when(
            depth > 0,
            F.concat(F.call_function("substring_index", key, slash, depth), slash),
        ).otherwise("")

    return F.transform(F.sequence(F.lit(0), key_depth(key)), prefix_at_depth)


def strip_prefix(key: Column, prefix: Column) -> Column:
    """Remove ``prefix`` from a key that is known to start with it."""
    return F.substr(key, F.length(prefix) + 1)


def rewrite_key_prefix(key: Column, old_prefix: Column, new_prefix: Column) -> Column:
    """Replace a key's leading ``old_prefix`` with ``new_prefix``. Later occurrences are unchanged."""
    return F.concat(new_prefix, strip_prefix(key, old_prefix))


def has_image_suffix(key: Column) -> Column:
    """Check whether a key ends in ``.jpg`` (case-sensitive)."""
    return key.endswith(IMAGE_SUFFIX)


def starts_with_split_and_class(relative_key: Column) -> Column:
    """Check whether a key relative to its release folder starts with ``<split>/<class>/``."""
    return relative_key.rlike(f"^{_SPLIT_AND_CLASS_PATTERN}")


def staged_version_number(folder: Column) -> Column:
    """Extract the version from a name ending in ``split_ver_<digits>`` and an optional slash; otherwise null."""
    return _extract_number(folder, rf"{STAGED_PREFIX}{_NUMBER_PATTERN}/?\z")


def served_version_number(path: Column) -> Column:
    """Extract the version from a path ending in ``version_<digits>`` and an optional slash; otherwise null."""
    return _extract_number(path, rf"{SERVED_PREFIX}{_NUMBER_PATTERN}/?\z")


def release_number(key: Column, prefix: str) -> Column:
    """Extract the release number from a key whose top-level folder is exactly ``<prefix><digits>/``."""
    return _extract_number(key, f"^{prefix}{_NUMBER_PATTERN}/")


def served_folder_name(folder: Column) -> Column:
    """``split_ver_007/`` is served as ``version_007/``. A folder without such a number keeps its name."""
    digits = _null_if_empty(F.regexp_extract(folder, f"{STAGED_PREFIX}([0-9]+)", 1))
    return F.coalesce(F.concat(F.lit(SERVED_PREFIX), digits, F.lit("/")), folder)


def trim_folder_slash(path: Column) -> Column:
    """Strip trailing slashes to match the path format in announcements; null if the result is empty."""
    return _null_if_empty(F.rtrim(path, F.lit("/")))


def storage_folder(path: Column) -> Column:
    """Normalize a logged path to a key prefix with no leading slash and one trailing slash; null if empty."""
    return F.concat(_null_if_empty(F.btrim(path, F.lit("/"))), F.lit("/"))


def file_number(name: Column) -> Column:
    """Extract the number from a raw image name such as ``good (17).jpg``; null if it has none."""
    stem = F.left(name, F.length(name) - len(IMAGE_SUFFIX))
    digits = F.trim(F.btrim(F.substring_index(stem, "(", -1), F.lit(")")))
    return _extract_number(digits, rf"^{_NUMBER_PATTERN}\z")


def release_file_name(image_class: Column, number: Column) -> Column:
    """Build a release file name such as ``good_00000017.jpg``. Long numbers are never truncated."""
    digits = number.cast("string")
    padded = F.lpad(
        digits, F.greatest(F.length(digits), F.lit(FILE_NUMBER_DIGITS)), "0"
    )
    return F.concat(image_class, F.lit("_"), padded, F.lit(IMAGE_SUFFIX))


def release_key(
    folder: Column, split: Column, image_class: Column, name: Column
) -> Column:
    """Build the key ``<folder><split>/<class>/<name>``; null if any part is null."""
    return F.concat(folder, split, F.lit("/"), image_class, F.lit("/"), name)


def document_key(folder: Column, split: Column) -> Column:
    """Build the key of a split's annotation document, ``<folder><split>/<split>.json``."""
    return F.concat(folder, split, F.lit("/"), split, F.lit(".json"))


def class_to_label(image_class: Column) -> Column:
    """Map a class name to its numeric label; null for an unknown class."""
    return F.coalesce(
        *(F.when(image_class == name, label) for name, label in LABELS.items())
    ).cast("long")


def label_to_class(label_value: Column) -> Column:
    """Map a numeric label to its class name; null for an unknown label."""
    return F.coalesce(
        *(F.when(label_value == label, name) for name, label in LABELS.items())
    )
